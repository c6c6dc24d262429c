-- Canonical 21-mers of A, C, G, T over the staged reads.
WITH staged AS (
  SELECT run_id, source_file, record_no, description, sequence, quality AS quality_scores
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no) AS rn FROM fastq_records
        WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL))
  WHERE rn = 1),
win AS (
  SELECT substr(upper(sequence), i, 21) AS k
  FROM staged, range(1, length(sequence) - 21 + 2) AS t(i)
  WHERE sequence IS NOT NULL AND length(sequence) >= 21)
SELECT least(k, reverse(translate(k, 'ACGT', 'TGCA'))) AS kmer, CAST(count(*) AS BIGINT) AS n
FROM win WHERE regexp_full_match(k, '[ACGT]{21}')
GROUP BY 1
