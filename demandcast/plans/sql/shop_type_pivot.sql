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
piv AS (SELECT home_fps,
    coalesce(sum(predicted_qty_kg) FILTER (WHERE CARD_TYPE = 'A'), 0.0) AS A,
    coalesce(sum(predicted_qty_kg) FILTER (WHERE CARD_TYPE = 'PH'), 0.0) AS PH,
    coalesce(sum(predicted_qty_kg) FILTER (WHERE CARD_TYPE = 'S'), 0.0) AS S
  FROM master GROUP BY home_fps),
shops AS (SELECT home_fps, A, PH, S, A + PH + S AS FPS_Total FROM piv)
SELECT * FROM shops
UNION ALL SELECT 'TOTAL', coalesce(sum(A), 0.0), coalesce(sum(PH), 0.0), coalesce(sum(S), 0.0), coalesce(sum(FPS_Total), 0.0) FROM shops
