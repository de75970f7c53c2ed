WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
mh AS (SELECT strftime(ALLOTMENT_MONTH, '%Y-%m') AS allotment_yearmonth, coalesce(sum(q), 0.0) AS total_qty_kg,
        count(DISTINCT TXN_NO) AS num_transactions, count(DISTINCT card_no) AS num_cards,
        coalesce(sum(q), 0.0) / nullif(count(DISTINCT card_no), 0) AS avg_per_card
      FROM lines WHERE ALLOTMENT_MONTH IS NOT NULL GROUP BY 1)
SELECT * FROM mh ORDER BY allotment_yearmonth
