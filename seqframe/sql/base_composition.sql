-- Residue composition of DNA and RNA sequences per alphabet.
WITH r AS (
  SELECT alphabet, lower(sequence) AS s FROM sequences
  WHERE alphabet IN ('DNA', 'RNA') AND sequence IS NOT NULL),
c AS (
  SELECT alphabet, count(*) AS n_sequences, sum(length(s)) AS n_residues,
         sum(length(s) - length(replace(s, 'a', ''))) AS n_a, sum(length(s) - length(replace(s, 'c', ''))) AS n_c,
         sum(length(s) - length(replace(s, 'g', ''))) AS n_g, sum(length(s) - length(replace(s, 't', ''))) AS n_t,
         sum(length(s) - length(replace(s, 'u', ''))) AS n_u, sum(length(s) - length(replace(s, 'n', ''))) AS n_n
  FROM r GROUP BY alphabet)
SELECT alphabet, CAST(n_sequences AS BIGINT) AS n_sequences, CAST(n_residues AS BIGINT) AS n_residues,
       CAST(n_a AS BIGINT) AS n_a, CAST(n_c AS BIGINT) AS n_c, CAST(n_g AS BIGINT) AS n_g, CAST(n_t AS BIGINT) AS n_t,
       CAST(n_u AS BIGINT) AS n_u, CAST(n_n AS BIGINT) AS n_n,
       CAST(n_residues - n_a - n_c - n_g - n_t - n_u - n_n AS BIGINT) AS n_other,
       CASE WHEN n_a + n_c + n_g + n_t + n_u > 0 THEN (n_g + n_c) / (n_a + n_c + n_g + n_t + n_u) END AS gc_fraction
FROM c
