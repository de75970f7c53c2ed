WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
)
SELECT l.TXN_NO, l.card_no, l.ALLOTMENT_MONTH, l.COMMODITY_CODE, l.q AS qty, p.CARD_TYPE
FROM lines l JOIN (SELECT DISTINCT card_no, CARD_TYPE FROM ration_cards) p ON p.card_no = l.card_no
WHERE p.CARD_TYPE = 'A'
