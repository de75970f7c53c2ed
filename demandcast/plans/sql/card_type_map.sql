SELECT DISTINCT card_no, CARD_TYPE FROM ration_cards
