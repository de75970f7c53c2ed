SELECT card_no, count(*) AS num_rows, count(DISTINCT CARD_TYPE) AS num_types,
  count(DISTINCT (FAMILY_HEAD_ENG, name, CARD_TYPE, NO_OF_MEMBERS)) = 1 AS identical
FROM ration_cards GROUP BY card_no HAVING count(*) > 1
