SELECT DISTINCT card_no FROM ration_cards c
WHERE NOT EXISTS (SELECT 1 FROM ration_txn t WHERE t.card_no = c.card_no)
