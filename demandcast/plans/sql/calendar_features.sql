WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM lines),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds)
SELECT month, CAST(month(month) AS INTEGER) AS month_of_year, CAST(year(month) AS INTEGER) AS year,
       CAST(quarter(month) AS INTEGER) AS quarter, sin(2 * pi() * month(month) / 12.0) AS month_sin,
       cos(2 * pi() * month(month) / 12.0) AS month_cos, CAST(month(month) IN (10, 11) AS INTEGER) AS is_festival_season,
       CAST(month(month) IN (6, 7, 8) AS INTEGER) AS is_monsoon
FROM months
