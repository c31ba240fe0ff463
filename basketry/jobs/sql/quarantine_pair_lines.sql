SELECT source, line_no, value, reason
FROM (SELECT source, line_no, value, CASE WHEN ends_with(value, '_id') THEN 'id_suffix'
            WHEN len(string_split(value, ',')) < 2 THEN 'too_few_fields'
            WHEN len(string_split(value, ',')) > 2 THEN 'too_many_fields' END AS reason FROM pair_lines)
WHERE reason IS NOT NULL
