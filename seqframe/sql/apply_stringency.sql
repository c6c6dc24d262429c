-- Rows each conversion job would reject, counted by job and first failing reason.
WITH fq AS (
  SELECT 'fastq_to_reads' AS job, 'null record' AS reason FROM fastq_records
  WHERE description IS NULL AND sequence IS NULL AND quality IS NULL),
rd AS (
  SELECT *, CASE WHEN name IS NOT NULL AND description IS NOT NULL THEN name || ' ' || description
                 ELSE coalesce(name, description) END AS header
  FROM reads),
rj AS (
  SELECT 'reads_to_fastq' AS job,
         CASE WHEN header IS NULL THEN 'null header' WHEN sequence IS NULL THEN 'null sequence'
              WHEN quality_scores IS NULL THEN 'null quality'
              WHEN length(sequence) <> length(quality_scores) THEN 'length mismatch'
              WHEN regexp_matches(header, '[\r\n]') THEN 'line break in header' END AS reason
  FROM rd),
sq AS (
  SELECT 'validate_sequences' AS job,
         CASE WHEN alphabet IS NULL OR alphabet NOT IN ('DNA', 'RNA', 'PROTEIN') THEN 'unknown alphabet'
              WHEN sequence IS NULL THEN 'null sequence'
              WHEN alphabet = 'DNA' AND regexp_matches(sequence, '[^acgtrymkswhbvdnACGTRYMKSWHBVDN-]') THEN 'illegal symbol'
              WHEN alphabet = 'RNA' AND regexp_matches(sequence, '[^acgurymkswhbvdnACGURYMKSWHBVDN-]') THEN 'illegal symbol'
              WHEN alphabet = 'PROTEIN' AND regexp_matches(sequence, '[^A-Za-z*-]') THEN 'illegal symbol' END AS reason
  FROM sequences),
fe AS (SELECT row_number() OVER () AS fid, f FROM (SELECT unnest(features) AS f FROM annotated_records)),
sp AS (SELECT fid, s.min AS lo, s.max AS hi FROM (SELECT fid, unnest(f.spans) AS s FROM fe)
       WHERE s.min IS NOT NULL AND s.max IS NOT NULL),
w AS (SELECT fid, lo, max(hi) OVER (PARTITION BY fid ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM sp),
gaps AS (SELECT fid, bool_or(reach IS NOT NULL AND lo > reach + 1) AS gap FROM w GROUP BY fid),
fj AS (
  SELECT 'annotated_to_features' AS job,
         CASE WHEN coalesce(g.gap, false) THEN 'non-contiguous location'
              WHEN fe.f.strand_token IS NOT NULL AND fe.f.strand_token NOT IN ('+', '-', '.', '?') THEN 'unknown strand token' END AS reason
  FROM fe LEFT JOIN gaps g USING (fid)),
allr AS (SELECT * FROM fq UNION ALL SELECT * FROM rj UNION ALL SELECT * FROM sq UNION ALL SELECT * FROM fj)
SELECT job, reason, CAST(count(*) AS BIGINT) AS n_rows FROM allr WHERE reason IS NOT NULL GROUP BY job, reason
