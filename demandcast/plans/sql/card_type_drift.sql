WITH every AS (
  SELECT card_no, card_category, ALLOTMENT_MONTH, TXN_NO FROM ration_txn
  UNION ALL SELECT card_no, card_category, ALLOTMENT_MONTH, TXN_NO FROM later_txn),
spelt AS (
  SELECT regexp_replace(card_no, '^\s+|\s+$', '', 'g') AS spelling, nullif(upper(regexp_replace(card_category, '^\s+|\s+$', '', 'g')), '') AS type,
    CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS month, TXN_NO FROM every),
lines AS (SELECT *, regexp_replace(spelling, '^0+', '') AS card FROM spelt WHERE spelling <> ''),
names AS (SELECT card, arg_max(spelling, length(spelling)) AS card_no FROM lines GROUP BY 1),
months AS (
  SELECT card, month, arg_max(type, (TXN_NO, type)) AS type FROM lines WHERE type IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
changes AS (SELECT *, coalesce(type <> lag(type) OVER (PARTITION BY card ORDER BY month), true) AS changed FROM months),
numbered AS (SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY card ORDER BY month) AS INTEGER) AS period FROM changes),
periods AS (SELECT card, period, any_value(type) AS line_type, min(month) AS first_month, max(month) AS last_month FROM numbered GROUP BY 1, 2),
registered AS (
  SELECT card, min(type) AS registered_type FROM (
    SELECT regexp_replace(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '^0+', '') AS card,
      nullif(upper(regexp_replace(CARD_TYPE, '^\s+|\s+$', '', 'g')), '') AS type FROM ration_cards)
  GROUP BY 1 HAVING count(DISTINCT type) = 1)
SELECT card_no, period, line_type, first_month, last_month, registered_type, line_type = registered_type AS matches_register
FROM periods JOIN names USING (card) LEFT JOIN registered USING (card)
WHERE card IN (SELECT card FROM periods WHERE period = 2)
