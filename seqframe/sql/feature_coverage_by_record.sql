-- Residues under at least one non-source feature, per (name, version).
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, version
                                 ORDER BY loaded_at DESC, sequence DESC, description DESC, alphabet DESC) AS rn
    FROM annotated_records) WHERE rn = 1),
base AS (
  SELECT name, version, CAST(length(sequence) AS BIGINT) AS length,
         CAST(coalesce(len(list_filter(features, lambda f: coalesce(f.type <> 'source', true))), 0) AS BIGINT) AS n_features,
         features
  FROM chosen),
spans AS (
  SELECT name, version, greatest(s.min, 1) AS lo, least(s.max, length) AS hi
  FROM (SELECT name, version, length, unnest(f.spans) AS s
        FROM (SELECT name, version, length, unnest(features) AS f FROM base)
        WHERE coalesce(f.type <> 'source', true))),
clipped AS (SELECT * FROM spans WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
w AS (SELECT *, max(hi) OVER (PARTITION BY name, version ORDER BY lo, hi
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM clipped),
cov AS (SELECT name, version, sum(greatest(0, hi - greatest(lo - 1, coalesce(reach, 0)))) AS covered
        FROM w GROUP BY name, version)
SELECT b.name, b.version, b.length, b.n_features, CAST(coalesce(c.covered, 0) AS BIGINT) AS covered,
       CASE WHEN b.length > 0 THEN coalesce(c.covered, 0) / b.length END AS coverage
FROM base b LEFT JOIN cov c USING (name, version)
