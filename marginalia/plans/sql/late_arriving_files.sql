-- Files whose modification time is earlier than the latest one among files listed before them.
WITH dated AS (
  SELECT file_id, path, modified_at,
         max(modified_at) OVER (ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM export_files WHERE modified_at IS NOT NULL
)
SELECT file_id, path, modified_at, latest_before FROM dated WHERE modified_at < latest_before
