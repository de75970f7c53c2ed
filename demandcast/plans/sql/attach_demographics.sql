WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
cards AS (
  SELECT card_no, FAMILY_HEAD_ENG, name, CARD_TYPE,
    CASE WHEN regexp_full_match(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS NO_OF_MEMBERS
  FROM ration_cards
),
members AS (
  SELECT card_no, member_id, gender,
    CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age
  FROM card_members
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
profile AS (
  SELECT card_no, count(member_id) AS num_members, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age,
    count(*) FILTER (WHERE gender = 'Female') AS num_females, count(*) FILTER (WHERE gender = 'Male') AS num_males,
    CAST(count(*) FILTER (WHERE gender = 'Female') AS DOUBLE) / nullif(count(member_id), 0) AS gender_ratio,
    count(*) FILTER (WHERE age < 18) AS num_children, count(*) FILTER (WHERE age >= 18 AND age <= 60) AS num_adults,
    count(*) FILTER (WHERE age > 60) AS num_elderly
  FROM members GROUP BY card_no)
SELECT pa.card_no, pa.month, pa.total_qty, p.num_members, p.avg_age, p.gender_ratio, p.num_children, p.num_adults,
  p.num_elderly, c.CARD_TYPE, CAST(CASE c.CARD_TYPE WHEN 'A' THEN 0 WHEN 'PH' THEN 1 WHEN 'S' THEN 2 ELSE 1 END AS INTEGER) AS card_type_encoded,
  c.NO_OF_MEMBERS
FROM panel pa LEFT JOIN profile p ON p.card_no = pa.card_no LEFT JOIN cards c ON c.card_no = pa.card_no
