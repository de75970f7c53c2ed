WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
mh AS (SELECT strftime(ALLOTMENT_MONTH, '%Y-%m') AS allotment_yearmonth, coalesce(sum(q), 0.0) AS total_qty_kg,
        count(DISTINCT TXN_NO) AS num_transactions, count(DISTINCT card_no) AS num_cards,
        coalesce(sum(q), 0.0) / nullif(count(DISTINCT card_no), 0) AS avg_per_card
      FROM lines WHERE ALLOTMENT_MONTH IS NOT NULL GROUP BY 1),
latest AS (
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
ov AS (SELECT coalesce(sum(predicted_qty_kg), 0.0) AS total_predicted_qty_kg, count(*) AS total_cards,
                  count(DISTINCT home_fps) AS total_fps FROM master)
SELECT allotment_yearmonth, total_qty_kg, num_transactions, num_cards, avg_per_card, 'Historical' AS status FROM mh
UNION ALL
SELECT (SELECT min(prediction_month) FROM latest), total_predicted_qty_kg, NULL, total_cards,
  CASE WHEN total_cards > 0 THEN total_predicted_qty_kg / total_cards ELSE 0.0 END, 'FORECAST' FROM ov
