WITH cards AS (
  SELECT card_no, FAMILY_HEAD_ENG, name, CARD_TYPE,
    CASE WHEN regexp_full_match(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(NO_OF_MEMBERS, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS NO_OF_MEMBERS
  FROM ration_cards
),
SELECT * FROM cards
