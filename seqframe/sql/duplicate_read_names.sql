-- Read names held by two or more distinct (sequence, quality) pairs within a run.
WITH v AS (
  SELECT run_id, name, sequence, quality_scores, count(*) AS n FROM reads
  WHERE name IS NOT NULL AND name <> '' GROUP BY ALL)
SELECT run_id, name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_variants
FROM v GROUP BY run_id, name HAVING count(*) >= 2
