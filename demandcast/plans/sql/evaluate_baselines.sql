WITH lines AS (
  SELECT *, CAST(date_trunc('month', ALLOTMENT_MONTH) AS DATE) AS m,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS q
  FROM ration_txn
),
cards AS (
  SELECT card_no, FAMILY_HEAD_ENG, name, CARD_TYPE,
    CASE WHEN regexp_full_match(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS NO_OF_MEMBERS
  FROM ration_cards
),
members AS (
  SELECT card_no, member_id, gender,
    CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age
  FROM card_members
),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM lines),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
ents AS (SELECT DISTINCT card_no FROM lines WHERE card_no IS NOT NULL),
tot AS (SELECT card_no, m AS month, coalesce(sum(q), 0.0) AS total_qty,
               count(DISTINCT TXN_NO) AS num_transactions, count(DISTINCT COMMODITY_CODE) AS num_commodities
        FROM lines WHERE card_no IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2),
panel AS (SELECT e.card_no, mo.month, coalesce(t.total_qty, 0.0) AS total_qty,
                 CAST(coalesce(t.num_transactions, 0) AS BIGINT) AS num_transactions,
                 CAST(coalesce(t.num_commodities, 0) AS BIGINT) AS num_commodities
          FROM ents e CROSS JOIN months mo LEFT JOIN tot t ON t.card_no = e.card_no AND t.month = mo.month),
profile AS (
  SELECT card_no, count(member_id) AS num_members, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age,
    count(*) FILTER (WHERE gender = 'Female') AS num_females, count(*) FILTER (WHERE gender = 'Male') AS num_males,
    CAST(count(*) FILTER (WHERE gender = 'Female') AS DOUBLE) / nullif(count(member_id), 0) AS gender_ratio,
    count(*) FILTER (WHERE age < 18) AS num_children, count(*) FILTER (WHERE age >= 18 AND age <= 60) AS num_adults,
    count(*) FILTER (WHERE age > 60) AS num_elderly
  FROM members GROUP BY card_no),
feat AS (
  SELECT card_no, month, total_qty,
    lag(total_qty, 1) OVER w AS lag_1, lag(total_qty, 2) OVER w AS lag_2, lag(total_qty, 3) OVER w AS lag_3,
    lag(total_qty, 6) OVER w AS lag_6,
    avg(total_qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3m,
    avg(total_qty) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6m,
    stddev_samp(total_qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3m,
    stddev_samp(total_qty) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6m,
    sin(2 * pi() * month(month) / 12.0) AS month_sin, cos(2 * pi() * month(month) / 12.0) AS month_cos,
    CAST(quarter(month) AS INTEGER) AS quarter,
    CAST(month(month) IN (10, 11) AS INTEGER) AS is_festival_season,
    CAST(month(month) IN (6, 7, 8) AS INTEGER) AS is_monsoon,
    coalesce(count(*) FILTER (WHERE total_qty > 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cumulative_active_months,
    avg(total_qty) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cumulative_avg_qty,
    CAST(row_number() OVER w - 1 AS INTEGER) AS months_since_start
  FROM panel WINDOW w AS (PARTITION BY card_no ORDER BY month)),
ft AS (
  SELECT f.*, CAST(f.cumulative_active_months AS DOUBLE) / (f.months_since_start + 1) AS activity_rate,
    p.num_members, p.avg_age, p.gender_ratio, p.num_children, p.num_adults, p.num_elderly,
    CASE c.CARD_TYPE WHEN 'A' THEN 0 WHEN 'PH' THEN 1 WHEN 'S' THEN 2 ELSE 1 END AS card_type_encoded,
    c.NO_OF_MEMBERS
  FROM feat f LEFT JOIN profile p ON p.card_no = f.card_no LEFT JOIN cards c ON c.card_no = f.card_no),
trows AS (
  SELECT * FROM ft WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_6 IS NOT NULL
    AND rolling_mean_3m IS NOT NULL AND rolling_mean_6m IS NOT NULL AND rolling_std_3m IS NOT NULL
    AND rolling_std_6m IS NOT NULL AND cumulative_avg_qty IS NOT NULL AND num_members IS NOT NULL
    AND avg_age IS NOT NULL AND gender_ratio IS NOT NULL AND NO_OF_MEMBERS IS NOT NULL),
split AS (SELECT t.*, CASE WHEN month = (SELECT max(month) FROM trows) THEN 'test' ELSE 'train' END AS split FROM trows t),
pred AS (
  SELECT 'last_value' AS method, total_qty AS y, greatest(coalesce(lag_1, 0.0), 0.0) AS p FROM split WHERE split = 'test'
  UNION ALL
  SELECT 'rolling_mean', total_qty, greatest(coalesce(rolling_mean_3m, 0.0), 0.0) FROM split WHERE split = 'test'),
agg AS (
  SELECT method, avg(abs(y - p)) AS MAE, sqrt(avg((y - p) * (y - p))) AS RMSE,
    100.0 * avg(abs(y - p) / y) FILTER (WHERE y > 0) AS MAPE, sum((y - p) * (y - p)) AS sse,
    var_pop(y) * count(*) AS sst FROM pred GROUP BY method)
SELECT method, MAE, RMSE, MAPE,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS R2 FROM agg
