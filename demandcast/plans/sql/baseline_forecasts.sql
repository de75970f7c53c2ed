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
f AS (SELECT card_no, month, lag(total_qty, 1) OVER w AS lag_1,
        avg(total_qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rm
      FROM panel WINDOW w AS (PARTITION BY card_no ORDER BY month)),
last AS (SELECT * FROM f WHERE month = (SELECT max(month) FROM f))
SELECT card_no, 'last_value' AS method, greatest(coalesce(lag_1, 0.0), 0.0) AS predicted_qty_kg,
       strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS prediction_month FROM last
UNION ALL
SELECT card_no, 'rolling_mean', greatest(coalesce(rm, 0.0), 0.0), strftime(month + INTERVAL 1 MONTH, '%Y-%m') FROM last
