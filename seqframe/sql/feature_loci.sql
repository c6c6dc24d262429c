-- Overlapping or touching non-source features of each catalog entry merged into loci.
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name
                                 ORDER BY version DESC, loaded_at DESC, sequence DESC, description DESC, alphabet DESC) AS rn
    FROM annotated_records) WHERE rn = 1),
feats AS (
  SELECT name, CAST(i - 1 AS INTEGER) AS idx, features[i] AS f, sequence
  FROM chosen, range(1, coalesce(len(features), 0) + 1) AS t(i)),
conv AS (
  SELECT name, idx, sequence,
         coalesce(nullif(f.type_term, 'ANY'), f.type) AS feature_type,
         CAST(list_min(list_transform(f.spans, lambda s: s.min)) - 1 AS BIGINT) AS start,
         CAST(list_max(list_transform(f.spans, lambda s: s.max)) AS BIGINT) AS "end",
         CASE f.strand_token WHEN '+' THEN 'FORWARD' WHEN '-' THEN 'REVERSE'
                             WHEN '.' THEN 'INDEPENDENT' WHEN '?' THEN 'UNKNOWN' END AS strand
  FROM feats),
iv AS (SELECT name, idx, start, "end" FROM conv
       WHERE coalesce(feature_type <> 'source', true) AND start IS NOT NULL AND "end" IS NOT NULL),
w AS (SELECT *, max("end") OVER (PARTITION BY name ORDER BY start, "end", idx
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR start > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY name ORDER BY start, "end", idx ROWS UNBOUNDED PRECEDING) AS locus FROM w)
SELECT name, min(start) AS locus_start, max("end") AS locus_end, CAST(count(*) AS BIGINT) AS n_features
FROM g GROUP BY name, locus
