WITH shop AS (
  SELECT card_no, regexp_replace(arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)), '\.0$', '') AS home_fps FROM ration_txn
  WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY card_no),
forecast AS (
  SELECT card_no, predicted_qty_kg FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card')),
lines AS (
  SELECT regexp_replace(home_fps, '\.0$', '') AS home_fps, date_trunc('month', ALLOTMENT_MONTH) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
wanted AS (
  SELECT coalesce(home_fps, 'UNKNOWN') AS home_fps, sum(predicted_qty_kg) AS kg FROM forecast LEFT JOIN shop USING (card_no) GROUP BY 1),
months AS (
  SELECT home_fps, m, coalesce(sum(q), 0) AS kg FROM lines WHERE home_fps IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2),
peaks AS (SELECT home_fps, max(kg) AS peak_kg FROM months GROUP BY 1)
SELECT home_fps, coalesce(kg, 0) AS forecast_kg, peak_kg, coalesce(kg, 0) - peak_kg AS gap_kg
FROM wanted FULL JOIN peaks USING (home_fps)
