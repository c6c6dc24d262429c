-- One row per feature element, 0-based half-open, with strand and names.
WITH f AS (SELECT name AS reference_name, unnest(features) AS f FROM annotated_records)
SELECT reference_name,
       coalesce(nullif(f.source_term, 'ANY'), f.source) AS source,
       coalesce(nullif(f.type_term, 'ANY'), f.type) AS feature_type,
       CAST(list_min(list_transform(f.spans, lambda s: s.min)) - 1 AS BIGINT) AS start,
       CAST(list_max(list_transform(f.spans, lambda s: s.max)) AS BIGINT) AS "end",
       CASE f.strand_token WHEN '+' THEN 'FORWARD' WHEN '-' THEN 'REVERSE'
                           WHEN '.' THEN 'INDEPENDENT' WHEN '?' THEN 'UNKNOWN' END AS strand,
       f.name AS name
FROM f
