-- The roster's lines that are not blank, trimmed.
SELECT line_no, regexp_replace(line_text, ${padding}, '', 'g') AS name
FROM roster_lines
WHERE name <> ''
