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
demo AS (SELECT pa.card_no, pa.month, pa.total_qty, c.CARD_TYPE, c.NO_OF_MEMBERS
  FROM panel pa LEFT JOIN cards c ON c.card_no = pa.card_no),
fresh AS (SELECT c.* FROM cards c WHERE NOT EXISTS (SELECT 1 FROM ration_txn t WHERE t.card_no = c.card_no)),
bp AS (SELECT CARD_TYPE, NO_OF_MEMBERS, avg(total_qty) AS mp FROM demo WHERE CARD_TYPE IS NOT NULL AND NO_OF_MEMBERS IS NOT NULL GROUP BY 1, 2),
bt AS (SELECT CARD_TYPE, avg(total_qty) AS mt FROM demo WHERE CARD_TYPE IS NOT NULL GROUP BY 1),
cold AS (SELECT f.card_no, f.CARD_TYPE, f.NO_OF_MEMBERS, coalesce(bp.mp, bt.mt, (SELECT avg(total_qty) FROM demo)) AS estimated_qty
  FROM fresh f LEFT JOIN bp ON bp.CARD_TYPE = f.CARD_TYPE AND bp.NO_OF_MEMBERS = f.NO_OF_MEMBERS
  LEFT JOIN bt ON bt.CARD_TYPE = f.CARD_TYPE)
SELECT * FROM cold
