WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
)
SELECT CAST((year(TXNDATETIME2) * 12 + month(TXNDATETIME2)) - (year(ALLOTMENT_MONTH) * 12 + month(ALLOTMENT_MONTH)) AS INTEGER) AS months_offset,
  count(*) AS num_lines, count(DISTINCT TXN_NO) AS num_visits, coalesce(sum(q), 0.0) AS total_qty_kg
FROM lines WHERE TXNDATETIME2 IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY 1
