WITH forecast AS (
  SELECT card_no, predicted_qty_kg FROM saved_forecasts
  WHERE level = 'card' AND run_id = (SELECT max(run_id) FROM saved_forecasts WHERE level = 'card')),
lines AS (
  SELECT card_no, nullif(upper(regexp_replace(regexp_replace(card_category, '^\s+|\s+$', '', 'g'), '\.0$', '')), '') AS card_category, COMMODITY_CODE,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
taken AS (
  SELECT card_no, card_category, COMMODITY_CODE, sum(q) AS kg FROM lines
  WHERE q > 0 AND card_no IS NOT NULL AND card_category IS NOT NULL AND COMMODITY_CODE IS NOT NULL GROUP BY 1, 2, 3),
shares AS (SELECT *, kg / sum(kg) OVER (PARTITION BY card_no) AS share FROM taken)
SELECT card_category, COMMODITY_CODE, sum(predicted_qty_kg * coalesce(share, 1)) AS predicted_qty_kg, count(*) AS num_entities
FROM forecast LEFT JOIN shares USING (card_no) GROUP BY 1, 2
