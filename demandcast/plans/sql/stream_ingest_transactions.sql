WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
)
SELECT TXN_NO, card_no, TXNDATETIME2, home_fps, card_category, ALLOTMENT_MONTH, COMMODITY_CODE, q AS qty, m AS allotment_yearmonth
FROM lines
