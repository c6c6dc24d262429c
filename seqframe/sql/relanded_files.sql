-- Members of groups of two or more landings with equal name and bytes, in landing order.
WITH g AS (
  SELECT file_id, landed_at,
         first_value(file_id) OVER (PARTITION BY file_name, content ORDER BY landed_at, file_id) AS first_file_id,
         row_number() OVER (PARTITION BY file_name, content ORDER BY landed_at, file_id) AS copy_no,
         count(*) OVER (PARTITION BY file_name, content) AS n
  FROM seq_files)
SELECT file_id, first_file_id, CAST(copy_no AS INTEGER) AS copy_no, landed_at FROM g WHERE n >= 2
