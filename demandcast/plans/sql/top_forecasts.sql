WITH latest AS (
  SELECT card_no, predicted_qty_kg, prediction_month, run_id FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card'))
SELECT CAST(row_number() OVER (ORDER BY predicted_qty_kg DESC, card_no) AS INTEGER) AS rank, card_no, predicted_qty_kg
FROM latest ORDER BY rank LIMIT 10
