-- Each raw alphabet label with its canonical value and row counts per table.
WITH l AS (
  SELECT alphabet AS label, 1 AS p, 0 AS a FROM plain_records
  UNION ALL SELECT alphabet, 0, 1 FROM annotated_records)
SELECT label,
       CASE WHEN label = 'DNA' THEN 'DNA' WHEN label = 'RNA' THEN 'RNA'
            WHEN label IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS canonical,
       CAST(sum(p) AS BIGINT) AS n_plain, CAST(sum(a) AS BIGINT) AS n_annotated
FROM l GROUP BY label
