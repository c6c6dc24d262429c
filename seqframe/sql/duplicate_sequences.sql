-- Residue strings (case ignored) stored under two or more distinct names.
SELECT min(name) AS representative, CAST(count(DISTINCT name) AS BIGINT) AS n_names,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(length(lower(sequence)) AS BIGINT) AS length
FROM sequences WHERE sequence IS NOT NULL AND length(sequence) > 0
GROUP BY lower(sequence) HAVING count(DISTINCT name) >= 2
