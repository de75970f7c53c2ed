WITH lines AS (
  SELECT card_no, coalesce(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '') AS spelling, regexp_replace(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '^0+', '') AS card,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
found AS (
  SELECT q, CASE WHEN spelling = '' THEN 'no_card'
                 WHEN card_no IN (SELECT card_no FROM ration_cards) THEN 'as_written'
                 WHEN card IN (SELECT regexp_replace(regexp_replace(card_no, '^\s+|\s+$', '', 'g'), '^0+', '') FROM ration_cards) THEN 'after_repair' ELSE 'unmatched' END AS outcome
  FROM lines)
SELECT outcome, count(found.outcome) AS num_lines, coalesce(sum(q), 0.0) AS total_qty_kg
FROM (VALUES ('no_card'), ('as_written'), ('after_repair'), ('unmatched')) AS every(outcome) LEFT JOIN found USING (outcome)
GROUP BY outcome
