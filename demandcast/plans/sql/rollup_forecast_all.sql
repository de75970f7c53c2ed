WITH latest AS (
  SELECT card_no, predicted_qty_kg, prediction_month, run_id FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card')),
lm AS (SELECT DISTINCT card_no, home_fps FROM ration_txn WHERE card_no IS NOT NULL AND home_fps IS NOT NULL)
SELECT lm.home_fps, sum(l.predicted_qty_kg) AS predicted_qty_kg, count(*) AS num_entities
FROM latest l JOIN lm ON lm.card_no = l.card_no GROUP BY lm.home_fps
