-- Features of each catalog entry by type, with total span and reverse-strand count.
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
  FROM feats)
SELECT name, feature_type, CAST(count(*) AS BIGINT) AS n_features,
       CAST(coalesce(sum("end" - start), 0) AS BIGINT) AS total_length,
       CAST(count(*) FILTER (WHERE strand = 'REVERSE') AS BIGINT) AS n_reverse
FROM conv GROUP BY name, feature_type
