-- Files and bytes per UTC day and lower-cased declared format.
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, lower(format) AS format,
       CAST(count(*) AS BIGINT) AS n_files, CAST(sum(byte_size) AS BIGINT) AS total_bytes
FROM seq_files GROUP BY 1, 2
