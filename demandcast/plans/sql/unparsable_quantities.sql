SELECT qty, count(*) AS num_lines
FROM ration_txn
WHERE qty IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY qty
