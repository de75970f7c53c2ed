SELECT DISTINCT card_no, home_fps FROM ration_txn WHERE card_no IS NOT NULL AND home_fps IS NOT NULL
