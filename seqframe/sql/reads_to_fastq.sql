-- Reads as FASTQ records: header is name and description; unwritable reads dropped.
WITH h AS (
  SELECT *, CASE WHEN name IS NOT NULL AND description IS NOT NULL THEN name || ' ' || description
                 ELSE coalesce(name, description) END AS header
  FROM reads)
SELECT header AS description, sequence, quality_scores AS quality
FROM h
WHERE header IS NOT NULL AND sequence IS NOT NULL AND quality_scores IS NOT NULL
  AND length(sequence) = length(quality_scores) AND NOT regexp_matches(header, '[\r\n]')
