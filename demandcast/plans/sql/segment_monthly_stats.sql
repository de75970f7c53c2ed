WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
kept AS (SELECT l.* FROM lines l JOIN (SELECT DISTINCT card_no, CARD_TYPE FROM ration_cards) p ON p.card_no = l.card_no
         WHERE p.CARD_TYPE = 'A'),
sums AS (SELECT card_no, ALLOTMENT_MONTH, coalesce(sum(q), 0.0) AS s FROM kept
         WHERE card_no IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY 1, 2)
SELECT (SELECT avg(s) FROM sums) AS mean_monthly_qty, (SELECT median(s) FROM sums) AS median_monthly_qty,
       (SELECT stddev_samp(s) FROM sums) AS std_monthly_qty, (SELECT count(DISTINCT card_no) FROM kept) AS num_cards
