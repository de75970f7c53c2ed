WITH lines AS (
  SELECT CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m, regexp_replace(card_no, '^\s+|\s+$', '', 'g') AS spelling, regexp_replace(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '^0+', '') AS card,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
bounds AS (SELECT min(m) AS first, max(m) AS last FROM lines),
names AS (SELECT card, arg_max(spelling, length(spelling)) AS card_no FROM lines WHERE spelling <> '' GROUP BY card),
months AS (SELECT card, m FROM lines WHERE spelling <> '' AND m IS NOT NULL GROUP BY card, m HAVING sum(q) > 0),
cards AS (SELECT card, max(m) AS last_active_month, count(*) AS active FROM months GROUP BY card),
rows AS (
  SELECT card_no, last_active_month, date_diff('month', last_active_month, last) AS months_since_last,
         active / (date_diff('month', first, last) + 1) AS active_share
  FROM cards JOIN names USING (card), bounds)
SELECT row_number() OVER (ORDER BY months_since_last DESC, active_share, card_no) AS rank, * FROM rows
