WITH visits AS (
  SELECT card_no, strftime(ALLOTMENT_MONTH, '%Y-%m') AS allotment_yearmonth, TXN_NO,
         regexp_replace(home_fps, '\.0$', '') AS shop
  FROM ration_txn WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL),
latest AS (
  SELECT card_no, allotment_yearmonth, shop FROM visits
  QUALIFY row_number() OVER (PARTITION BY card_no, allotment_yearmonth ORDER BY TXN_NO DESC, shop DESC) = 1),
moves AS (
  SELECT *, lag(shop) OVER (PARTITION BY card_no ORDER BY allotment_yearmonth) AS before FROM latest)
SELECT allotment_yearmonth, count(*) AS num_cards, count(*) FILTER (WHERE shop <> before) AS moved_cards
FROM moves GROUP BY 1
