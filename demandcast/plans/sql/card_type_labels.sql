SELECT t.CARD_TYPE, coalesce(l.label, t.CARD_TYPE) AS label
FROM (SELECT DISTINCT CARD_TYPE FROM ration_cards) t
LEFT JOIN code_labels l ON l.kind = 'card_type' AND l.code = t.CARD_TYPE
