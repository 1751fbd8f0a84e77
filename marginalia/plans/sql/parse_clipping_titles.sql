-- Name and authors of each distinct title line of clippings records with three or more lines.
WITH lines AS (
  SELECT DISTINCT c.file_id, c.line_no, c.line
  FROM clipping_lines c JOIN export_files e ON e.file_id = c.file_id AND e.kind = 'clippings'
),
texts AS (
  SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS text FROM lines GROUP BY file_id
),
pieces AS (
  SELECT unnest(string_split(text, '==========')) AS piece FROM texts
),
records AS (
  SELECT replace(regexp_replace(regexp_replace(piece, '^[\r\n\x{FEFF}]+', ''), '[\r\n]+$', ''),
                 chr(13) || chr(10), chr(10)) AS raw
  FROM pieces
),
titles AS (
  SELECT DISTINCT string_split(raw, chr(10))[1] AS title
  FROM records
  WHERE raw <> '' AND len(string_split(raw, chr(10))) > 2 AND octet_length(encode(raw)) <= 1048576
),
parsed AS (
  SELECT title,
         regexp_extract_all(title, '\(([^)]+)\)', 1) AS groups,
         regexp_extract(title, '(?s)^(.*)\(', 1) AS before_paren
  FROM titles
)
SELECT title,
       CASE WHEN len(groups) = 0 THEN title
            WHEN before_paren = '' THEN NULL
            ELSE regexp_replace(before_paren, ' $', '') END AS name,
       CASE WHEN len(groups) = 0 THEN ''
            WHEN before_paren = '' THEN NULL
            ELSE groups[-1] END AS authors,
       (len(groups) > 0 AND before_paren = '') AS bad_title
FROM parsed
