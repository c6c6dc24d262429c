-- Per run: Sanger quality over every quality character.
WITH staged AS (
  SELECT run_id, source_file, record_no, description, sequence, quality AS quality_scores
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn FROM fastq_records
        WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL))
  WHERE rn = 1),
calls AS (
  SELECT run_id, unicode(substr(quality_scores, i, 1)) - 33 AS q
  FROM staged, range(1, length(quality_scores) + 1) AS t(i)
  WHERE quality_scores IS NOT NULL)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_calls, avg(q) AS mean_quality,
       avg(CASE WHEN q >= 30 THEN 1.0 ELSE 0.0 END) AS q30_fraction,
       CAST(min(q) AS INTEGER) AS min_quality, CAST(max(q) AS INTEGER) AS max_quality
FROM calls GROUP BY run_id
