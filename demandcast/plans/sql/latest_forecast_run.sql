WITH latest AS (
  SELECT card_no, predicted_qty_kg, prediction_month, run_id FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card'))
SELECT * FROM latest
