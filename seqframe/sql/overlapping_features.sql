-- Pairs of non-source features of a catalog entry whose intervals overlap.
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
       WHERE coalesce(feature_type <> 'source', true) AND start IS NOT NULL AND "end" IS NOT NULL)
SELECT a.name, a.idx AS feature_i, b.idx AS feature_j,
       CAST(least(a."end", b."end") - greatest(a.start, b.start) AS BIGINT) AS overlap_length
FROM iv a JOIN iv b ON a.name = b.name AND a.idx < b.idx
WHERE greatest(a.start, b.start) < least(a."end", b."end")
