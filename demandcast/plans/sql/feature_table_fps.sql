WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM lines),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
ents AS (SELECT DISTINCT home_fps FROM lines WHERE home_fps IS NOT NULL),
tot AS (SELECT home_fps, m AS month, coalesce(sum(q), 0.0) AS total_qty
        FROM lines WHERE home_fps IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2),
panel AS (SELECT e.home_fps, mo.month, coalesce(t.total_qty, 0.0) AS total_qty
          FROM ents e CROSS JOIN months mo LEFT JOIN tot t ON t.home_fps = e.home_fps AND t.month = mo.month),
feat AS (
  SELECT home_fps, month, total_qty,
    lag(total_qty, 1) OVER w AS lag_1, lag(total_qty, 2) OVER w AS lag_2, lag(total_qty, 3) OVER w AS lag_3,
    lag(total_qty, 6) OVER w AS lag_6,
    avg(total_qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3m,
    avg(total_qty) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6m,
    stddev_samp(total_qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3m,
    stddev_samp(total_qty) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6m,
    sin(2 * pi() * month(month) / 12.0) AS month_sin, cos(2 * pi() * month(month) / 12.0) AS month_cos,
    CAST(quarter(month) AS INTEGER) AS quarter,
    CAST(month(month) IN (10, 11) AS INTEGER) AS is_festival_season,
    CAST(month(month) IN (6, 7, 8) AS INTEGER) AS is_monsoon,
    coalesce(count(*) FILTER (WHERE total_qty > 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cumulative_active_months,
    avg(total_qty) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cumulative_avg_qty,
    CAST(row_number() OVER w - 1 AS INTEGER) AS months_since_start
  FROM panel WINDOW w AS (PARTITION BY home_fps ORDER BY month))
SELECT home_fps, month, total_qty, lag_1, lag_2, lag_3, lag_6, rolling_mean_3m, rolling_mean_6m, rolling_std_3m,
  rolling_std_6m, month_sin, month_cos, quarter, is_festival_season, is_monsoon, cumulative_active_months,
  cumulative_avg_qty, months_since_start,
  CAST(cumulative_active_months AS DOUBLE) / (months_since_start + 1) AS activity_rate
FROM feat
