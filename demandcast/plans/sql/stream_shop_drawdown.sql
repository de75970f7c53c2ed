WITH forecast AS (
  SELECT regexp_replace(home_fps, '\.0$', '') AS home_fps, prediction_month, sum(predicted_qty_kg) AS forecast_kg FROM saved_forecasts
  WHERE level = 'fps' AND home_fps IS NOT NULL AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'fps')
  GROUP BY 1, 2),
lines AS (
  SELECT regexp_replace(home_fps, '\.0$', '') AS home_fps, strftime(ALLOTMENT_MONTH, '%Y-%m') AS prediction_month,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
taken AS (SELECT home_fps, prediction_month, sum(q) AS kg FROM lines GROUP BY 1, 2)
SELECT home_fps, prediction_month, forecast_kg, coalesce(kg, 0) AS collected_kg, forecast_kg - coalesce(kg, 0) AS remaining_kg
FROM forecast LEFT JOIN taken USING (home_fps, prediction_month)
