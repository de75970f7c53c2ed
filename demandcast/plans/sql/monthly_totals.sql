WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
)
SELECT card_no, m AS month, coalesce(sum(q), 0.0) AS total_qty, count(DISTINCT TXN_NO) AS num_transactions,
       count(DISTINCT COMMODITY_CODE) AS num_commodities
FROM lines WHERE card_no IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2
