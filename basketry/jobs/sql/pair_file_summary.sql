SELECT source, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS pairs,
       count(*) FILTER (WHERE reason = 'id_suffix') AS id_suffix,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few,
       count(*) FILTER (WHERE reason = 'too_many_fields') AS too_many
FROM (SELECT source, CASE WHEN ends_with(value, '_id') THEN 'id_suffix'
            WHEN len(string_split(value, ',')) < 2 THEN 'too_few_fields'
            WHEN len(string_split(value, ',')) > 2 THEN 'too_many_fields' END AS reason FROM pair_lines)
GROUP BY source
