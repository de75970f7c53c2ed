WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn),
months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month, min(m) AS first_month FROM lines),
later AS (SELECT month, first_month FROM months WHERE month > first_month),
cards AS (
  SELECT month, first_month, card_no,
    coalesce(regexp_replace(arg_max(home_fps, (ALLOTMENT_MONTH, TXN_NO, home_fps)) FILTER (home_fps IS NOT NULL), '\.0$', ''), 'UNKNOWN') AS home_fps,
    coalesce(sum(q) FILTER (m >= month - INTERVAL 3 MONTH), 0) AS kg
  FROM later JOIN lines ON m < month WHERE card_no IS NOT NULL GROUP BY 1, 2, 3),
plans AS (
  SELECT month, home_fps, sum(greatest(kg, 0) / least(3, date_diff('month', first_month, month))) AS plan_kg, count(*) AS num_cards
  FROM cards GROUP BY 1, 2),
actual AS (
  SELECT m AS month, coalesce(regexp_replace(home_fps, '\.0$', ''), 'UNKNOWN') AS home_fps, coalesce(sum(q), 0) AS actual_kg
  FROM lines WHERE m IN (SELECT month FROM later) GROUP BY 1, 2)
SELECT month, home_fps, coalesce(plan_kg, 0) AS plan_kg, CAST(coalesce(num_cards, 0) AS BIGINT) AS num_cards,
  coalesce(actual_kg, 0) AS actual_kg, coalesce(actual_kg, 0) - coalesce(plan_kg, 0) AS gap_kg
FROM plans FULL JOIN actual USING (month, home_fps)
