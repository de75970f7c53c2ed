WITH latest AS (
  SELECT card_no, predicted_qty_kg, prediction_month, run_id FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card')),
shop AS (
  SELECT card_no, arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)) AS home_fps FROM ration_txn
  WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY card_no)
SELECT coalesce(s.home_fps, 'UNKNOWN') AS home_fps, sum(l.predicted_qty_kg) AS predicted_qty_kg, count(*) AS num_entities
FROM latest l LEFT JOIN shop s ON s.card_no = l.card_no GROUP BY 1
