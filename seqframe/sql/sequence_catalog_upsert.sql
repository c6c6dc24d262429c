-- Newest version of each entry name.
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name
                                 ORDER BY version DESC, loaded_at DESC, sequence DESC, description DESC, alphabet DESC) AS rn
    FROM annotated_records) WHERE rn = 1)
SELECT name, version, description,
       CASE WHEN alphabet = 'DNA' THEN 'DNA' WHEN alphabet = 'RNA' THEN 'RNA'
            WHEN alphabet IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet,
       CAST(length(sequence) AS BIGINT) AS length, CAST(coalesce(len(features), 0) AS BIGINT) AS n_features, loaded_at
FROM chosen
