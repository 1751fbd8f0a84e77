-- Clippings records: each file's lines joined by LF, cut at every run of ten '=',
-- edges stripped, CRLF made LF, empty pieces dropped, numbered from 1 per file.
WITH lines AS (
  SELECT DISTINCT c.file_id, c.line_no, c.line
  FROM clipping_lines c JOIN export_files e ON e.file_id = c.file_id AND e.kind = 'clippings'
),
texts AS (
  SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS text FROM lines GROUP BY file_id
),
pieces AS (
  SELECT file_id,
         unnest(string_split(text, '==========')) AS piece,
         unnest(generate_series(1, len(string_split(text, '==========')))) AS piece_no
  FROM texts
),
stripped AS (
  SELECT file_id, piece_no,
         replace(regexp_replace(regexp_replace(piece, '^[\r\n\x{FEFF}]+', ''), '[\r\n]+$', ''),
                 chr(13) || chr(10), chr(10)) AS raw
  FROM pieces
)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY piece_no) AS BIGINT) AS rec_seq, raw
FROM stripped
WHERE raw <> ''
