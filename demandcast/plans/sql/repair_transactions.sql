WITH names AS (
  SELECT regexp_replace(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '^0+', '') AS card, arg_max(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), length(regexp_replace(card_no, '^\s+|\s+$', '', 'g'))) AS spelling
  FROM (SELECT card_no FROM ration_txn UNION SELECT card_no FROM ration_cards) GROUP BY 1),
lines AS (
  SELECT *, regexp_replace(card_no, '^\s+|\s+$', '', 'g') AS trimmed, regexp_replace(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '^0+', '') AS card,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn)
SELECT DISTINCT TXN_NO, spelling AS card_no, MEMBER_ID, MEMBERNAME_ENG, TXNDATETIME2,
  regexp_replace(regexp_replace(home_fps, '^\s+|\s+$', '', 'g'), '\.0$', '') AS home_fps, card_category, ALLOTMENT_MONTH,
  COMMODITY_CODE, q AS qty
FROM lines JOIN names USING (card) WHERE trimmed <> '' AND ALLOTMENT_MONTH IS NOT NULL AND q IS NOT NULL
