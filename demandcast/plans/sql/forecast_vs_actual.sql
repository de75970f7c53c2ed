WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM lines),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
ents AS (SELECT DISTINCT card_no FROM lines WHERE card_no IS NOT NULL),
tot AS (SELECT card_no, m AS month, coalesce(sum(q), 0.0) AS total_qty,
               count(DISTINCT TXN_NO) AS num_transactions, count(DISTINCT COMMODITY_CODE) AS num_commodities
        FROM lines WHERE card_no IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2),
panel AS (SELECT e.card_no, mo.month, coalesce(t.total_qty, 0.0) AS total_qty,
                 CAST(coalesce(t.num_transactions, 0) AS BIGINT) AS num_transactions,
                 CAST(coalesce(t.num_commodities, 0) AS BIGINT) AS num_commodities
          FROM ents e CROSS JOIN months mo LEFT JOIN tot t ON t.card_no = e.card_no AND t.month = mo.month),
runs AS (SELECT * FROM saved_forecasts WHERE level = 'card'
         AND prediction_month IN (SELECT DISTINCT strftime(month, '%Y-%m') FROM panel)),
s AS (SELECT r.run_id, r.prediction_month, coalesce(p.total_qty, 0.0) AS y, greatest(r.predicted_qty_kg, 0.0) AS p
      FROM runs r LEFT JOIN panel p ON p.card_no = r.card_no AND strftime(p.month, '%Y-%m') = r.prediction_month),
a AS (SELECT run_id, prediction_month, count(*) AS num_cards, avg(abs(y - p)) AS MAE, sqrt(avg((y - p) * (y - p))) AS RMSE,
        100.0 * avg(abs(y - p) / y) FILTER (WHERE y > 0) AS MAPE, sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst
      FROM s GROUP BY 1, 2)
SELECT run_id, prediction_month, num_cards, MAE, RMSE, MAPE,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS R2 FROM a
