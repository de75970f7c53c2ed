WITH shop AS (
  SELECT card_no, regexp_replace(arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)), '\.0$', '') AS home_fps FROM ration_txn
  WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY card_no),
forecast AS (
  SELECT card_no, predicted_qty_kg FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card')),
lines AS (
  SELECT card_no, COMMODITY_CODE,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
taken AS (
  SELECT card_no, COMMODITY_CODE, sum(q) AS kg FROM lines
  WHERE q > 0 AND card_no IS NOT NULL AND COMMODITY_CODE IS NOT NULL GROUP BY 1, 2),
shares AS (SELECT card_no, COMMODITY_CODE, kg / sum(kg) OVER (PARTITION BY card_no) AS share FROM taken)
SELECT coalesce(home_fps, 'UNKNOWN') AS home_fps, COMMODITY_CODE, sum(predicted_qty_kg * coalesce(share, 1)) AS predicted_qty_kg,
  count(*) AS num_cards
FROM forecast LEFT JOIN shop USING (card_no) LEFT JOIN shares USING (card_no) GROUP BY 1, 2
