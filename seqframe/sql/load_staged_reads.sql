-- One read per (source_file, record_no); all-null records dropped.
SELECT run_id, source_file, record_no,
       split_part(description, ' ', 1) AS name, description, 'DNA' AS alphabet, sequence,
       CAST(length(sequence) AS BIGINT) AS length, quality AS quality_scores
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn
  FROM fastq_records
  WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL)
) WHERE rn = 1
