SELECT card_no, CARD_TYPE, CAST(CASE CARD_TYPE WHEN 'A' THEN 0 WHEN 'PH' THEN 1 WHEN 'S' THEN 2 ELSE 1 END AS INTEGER) AS card_type_encoded FROM ration_cards
