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
ov AS (SELECT coalesce(sum(predicted_qty_kg), 0.0) AS total_predicted_qty_kg, count(*) AS total_cards,
                  count(DISTINCT home_fps) AS total_fps FROM master)
SELECT 'Total Predicted Quantity (kg)' AS metric, CAST(total_predicted_qty_kg AS DOUBLE) AS value FROM ov
UNION ALL SELECT 'Total Cards', CAST(total_cards AS DOUBLE) FROM ov
UNION ALL SELECT 'Total FPS Shops', CAST(total_fps AS DOUBLE) FROM ov
UNION ALL SELECT 'Average per FPS (kg)', CASE WHEN total_fps > 0 THEN total_predicted_qty_kg / total_fps ELSE 0.0 END FROM ov
UNION ALL SELECT 'Average per Card (kg)', CASE WHEN total_cards > 0 THEN total_predicted_qty_kg / total_cards ELSE 0.0 END FROM ov
