WITH members AS (
  SELECT card_no, member_id, gender,
    CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age
  FROM card_members
),
profile AS (
  SELECT card_no, count(member_id) AS num_members, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age,
    count(*) FILTER (WHERE gender = 'Female') AS num_females, count(*) FILTER (WHERE gender = 'Male') AS num_males,
    CAST(count(*) FILTER (WHERE gender = 'Female') AS DOUBLE) / nullif(count(member_id), 0) AS gender_ratio,
    count(*) FILTER (WHERE age < 18) AS num_children, count(*) FILTER (WHERE age >= 18 AND age <= 60) AS num_adults,
    count(*) FILTER (WHERE age > 60) AS num_elderly
  FROM members GROUP BY card_no)
SELECT * FROM profile
