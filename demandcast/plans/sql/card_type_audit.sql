SELECT p.CARD_TYPE, count(*) AS num_lines
FROM ration_txn t LEFT JOIN (SELECT DISTINCT card_no, CARD_TYPE FROM ration_cards) p ON p.card_no = t.card_no
GROUP BY p.CARD_TYPE
