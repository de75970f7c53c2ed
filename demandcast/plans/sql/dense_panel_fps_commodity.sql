WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM lines),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
ents AS (SELECT DISTINCT home_fps, COMMODITY_CODE FROM lines WHERE home_fps IS NOT NULL AND COMMODITY_CODE IS NOT NULL),
tot AS (SELECT home_fps, COMMODITY_CODE, m AS month, coalesce(sum(q), 0.0) AS total_qty,
               count(DISTINCT TXN_NO) AS num_transactions, count(DISTINCT COMMODITY_CODE) AS num_commodities
        FROM lines WHERE home_fps IS NOT NULL AND COMMODITY_CODE IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.home_fps, e.COMMODITY_CODE, mo.month, coalesce(t.total_qty, 0.0) AS total_qty,
       CAST(coalesce(t.num_transactions, 0) AS BIGINT) AS num_transactions,
       CAST(coalesce(t.num_commodities, 0) AS BIGINT) AS num_commodities
FROM ents e CROSS JOIN months mo
LEFT JOIN tot t ON t.home_fps = e.home_fps AND t.COMMODITY_CODE = e.COMMODITY_CODE AND t.month = mo.month
