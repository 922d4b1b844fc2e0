SELECT list_name, listed_name, count(*) AS line_count
FROM (
    SELECT list_name,
           lower(regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS listed_name
    FROM list_lines
)
WHERE listed_name <> ''
GROUP BY list_name, listed_name
