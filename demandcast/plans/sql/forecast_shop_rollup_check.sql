WITH shop AS (
  SELECT card_no, regexp_replace(arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)), '\.0$', '') AS home_fps FROM ration_txn
  WHERE card_no IS NOT NULL AND home_fps IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL GROUP BY card_no),
newest AS (
  SELECT prediction_month, level, max(run_id) AS run_id FROM saved_forecasts WHERE level IN ('card', 'fps') GROUP BY 1, 2),
rows AS (
  SELECT * FROM saved_forecasts JOIN newest USING (prediction_month, level, run_id)
  WHERE prediction_month IN (SELECT prediction_month FROM newest GROUP BY 1 HAVING count(*) = 2)),
cards AS (
  SELECT prediction_month, coalesce(shop.home_fps, 'UNKNOWN') AS home_fps, sum(predicted_qty_kg) AS kg, count(*) AS n
  FROM rows LEFT JOIN shop USING (card_no) WHERE level = 'card' GROUP BY 1, 2),
shops AS (
  SELECT prediction_month, coalesce(regexp_replace(home_fps, '\.0$', ''), 'UNKNOWN') AS home_fps, sum(predicted_qty_kg) AS kg
  FROM rows WHERE level = 'fps' GROUP BY 1, 2)
SELECT prediction_month, home_fps, coalesce(cards.kg, 0) AS card_qty_kg, coalesce(n, 0) AS num_cards,
  coalesce(shops.kg, 0) AS fps_qty_kg, coalesce(cards.kg, 0) - coalesce(shops.kg, 0) AS difference_kg
FROM cards FULL JOIN shops USING (prediction_month, home_fps)
