SELECT TXN_NO, card_no, MEMBER_ID, MEMBERNAME_ENG, TXNDATETIME2, home_fps, card_category, ALLOTMENT_MONTH,
  COMMODITY_CODE, qty, count(*) AS copies
FROM ration_txn GROUP BY ALL HAVING count(*) > 1
