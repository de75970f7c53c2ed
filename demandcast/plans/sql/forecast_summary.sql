WITH latest AS (
  SELECT card_no, predicted_qty_kg, prediction_month, run_id FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card'))
SELECT count(*) AS num_entities, sum(predicted_qty_kg) AS total_qty_kg, avg(predicted_qty_kg) AS mean_qty_kg,
       min(prediction_month) AS prediction_month FROM latest
