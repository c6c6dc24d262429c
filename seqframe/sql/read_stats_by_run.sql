-- Per run: reads, files, bases and read-length range of the staged reads.
WITH staged AS (
  SELECT run_id, source_file, record_no, description, sequence, quality AS quality_scores
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn FROM fastq_records
        WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL))
  WHERE rn = 1)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS n_reads,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       CAST(sum(length(sequence)) AS BIGINT) AS n_bases,
       CAST(min(length(sequence)) AS BIGINT) AS min_length,
       CAST(max(length(sequence)) AS BIGINT) AS max_length,
       avg(length(sequence)) AS mean_length
FROM staged GROUP BY run_id
