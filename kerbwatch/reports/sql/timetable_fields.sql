SELECT *,
       regexp_replace(regexp_replace(line_text, '\r$', ''),
                      CASE WHEN line_no = 1 THEN '^\x{FEFF}' ELSE '^' END, '') AS content,
       CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM schedule_lines
WHERE content <> ''
