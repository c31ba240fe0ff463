SELECT source, line_no, value, split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
FROM pair_lines
WHERE ends_with(value, '_id') AND value <> 'user_id,business_id' AND len(string_split(value, ',')) = 2
