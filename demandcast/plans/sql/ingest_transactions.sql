WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
)
SELECT TXN_NO, card_no, MEMBER_ID, MEMBERNAME_ENG, TXNDATETIME2, home_fps, card_category, ALLOTMENT_MONTH, COMMODITY_CODE,
  q AS qty, CAST(year(ALLOTMENT_MONTH) AS INTEGER) AS allotment_year, CAST(month(ALLOTMENT_MONTH) AS INTEGER) AS allotment_month_num,
  m AS allotment_yearmonth, CAST(year(TXNDATETIME2) AS INTEGER) AS txn_year, CAST(month(TXNDATETIME2) AS INTEGER) AS txn_month,
  CAST(isodow(TXNDATETIME2) - 1 AS INTEGER) AS txn_day_of_week
FROM lines
