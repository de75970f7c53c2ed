WITH latest AS (
  SELECT card_no, predicted_qty_kg, prediction_month, run_id FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card')),
shop AS (
  SELECT card_no, arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)) AS home_fps FROM ration_txn
  WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY card_no),
types AS (SELECT DISTINCT card_no, CARD_TYPE FROM ration_cards),
master AS (
  SELECT l.card_no, coalesce(t.CARD_TYPE, 'PH') AS CARD_TYPE, coalesce(s.home_fps, 'UNKNOWN') AS home_fps,
         l.predicted_qty_kg
  FROM latest l LEFT JOIN types t ON t.card_no = l.card_no LEFT JOIN shop s ON s.card_no = l.card_no),
v2 AS (SELECT CARD_TYPE, sum(predicted_qty_kg) AS total_qty_kg, count(*) AS num_cards, avg(predicted_qty_kg) AS avg_per_card,
        100.0 * sum(predicted_qty_kg) / nullif((SELECT sum(predicted_qty_kg) FROM master), 0) AS share_pct
      FROM master GROUP BY CARD_TYPE)
SELECT * FROM v2 ORDER BY total_qty_kg DESC
