SELECT 'transactions' AS source, count(*) AS num_rows, min(ALLOTMENT_MONTH) AS min_month, max(ALLOTMENT_MONTH) AS max_month,
  count(DISTINCT card_no) AS distinct_cards FROM ration_txn
UNION ALL SELECT 'members', count(*), NULL, NULL, count(DISTINCT card_no) FROM card_members
UNION ALL SELECT 'cards', count(*), NULL, NULL, NULL FROM ration_cards
