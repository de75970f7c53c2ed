WITH shop AS (
  SELECT card_no, arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)) AS home_fps FROM ration_txn
  WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY card_no)
SELECT * FROM shop
