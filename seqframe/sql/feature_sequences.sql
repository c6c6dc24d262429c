-- Residues under each in-bounds feature of the DNA catalog entries.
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
dna AS (SELECT c.* FROM conv c JOIN chosen e USING (name) WHERE e.alphabet = 'DNA'),
cut AS (SELECT name, idx, feature_type, strand, substr(lower(sequence), CAST(start + 1 AS BIGINT), CAST("end" - start AS BIGINT)) AS piece
        FROM dna WHERE start >= 0 AND start < "end" AND "end" <= length(sequence))
SELECT name, idx AS feature_index, feature_type, strand,
       CASE WHEN strand = 'REVERSE' THEN reverse(translate(piece, 'acgtrykmbvdh', 'tgcayrmkvbhd')) ELSE piece END AS residues
FROM cut
