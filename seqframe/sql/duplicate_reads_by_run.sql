-- Per run: reads repeating another read's upper-cased bases.
WITH staged AS (
  SELECT run_id, source_file, record_no, description, sequence, quality AS quality_scores
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn FROM fastq_records
        WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL))
  WHERE rn = 1),
copies AS (SELECT run_id, upper(sequence) AS s, count(*) AS c FROM staged
           WHERE sequence IS NOT NULL AND length(sequence) > 0 GROUP BY run_id, upper(sequence))
SELECT run_id, CAST(sum(c) AS BIGINT) AS n_reads, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_duplicates, (sum(c) - count(*)) / sum(c) AS duplicate_fraction,
       CAST(max(c) AS BIGINT) AS max_copies
FROM copies GROUP BY run_id
