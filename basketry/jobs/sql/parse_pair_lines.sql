SELECT source, line_no, split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
FROM pair_lines
WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
