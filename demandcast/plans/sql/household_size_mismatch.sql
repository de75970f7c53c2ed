WITH cards AS (
  SELECT card_no, FAMILY_HEAD_ENG, name, CARD_TYPE,
    CASE WHEN regexp_full_match(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS NO_OF_MEMBERS
  FROM ration_cards
),
listed AS (SELECT card_no, count(DISTINCT member_id) AS listed_members FROM card_members GROUP BY card_no),
declared AS (SELECT DISTINCT card_no, NO_OF_MEMBERS AS declared_members FROM cards)
SELECT d.card_no, d.declared_members, coalesce(l.listed_members, 0) AS listed_members,
  d.declared_members - coalesce(l.listed_members, 0) AS difference
FROM declared d LEFT JOIN listed l ON l.card_no = d.card_no
WHERE d.declared_members IS NULL OR d.declared_members <> coalesce(l.listed_members, 0)
