-- Staged records that cannot be written back as Sanger FASTQ, with the first reason.
WITH staged AS (
  SELECT run_id, source_file, record_no, description, sequence, quality AS quality_scores
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn FROM fastq_records
        WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL))
  WHERE rn = 1),
judged AS (
  SELECT source_file, record_no, run_id,
         CASE WHEN sequence IS NULL THEN 'null sequence'
              WHEN quality_scores IS NULL THEN 'null quality'
              WHEN length(sequence) = 0 THEN 'empty read'
              WHEN length(sequence) <> length(quality_scores) THEN 'length mismatch'
              WHEN regexp_matches(quality_scores, '[^!-~]') THEN 'quality out of range'
              WHEN description IS NULL THEN 'null header' END AS reason
  FROM staged)
SELECT * FROM judged WHERE reason IS NOT NULL
