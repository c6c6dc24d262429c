-- Per run and 1-based position: calls and mean quality.
WITH staged AS (
  SELECT run_id, source_file, record_no, description, sequence, quality AS quality_scores
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn FROM fastq_records
        WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL))
  WHERE rn = 1)
SELECT run_id, CAST(i AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n_calls,
       avg(unicode(substr(quality_scores, i, 1)) - 33) AS mean_quality
FROM staged, range(1, length(quality_scores) + 1) AS t(i)
WHERE quality_scores IS NOT NULL
GROUP BY run_id, i
