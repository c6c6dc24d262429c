-- Annotated entries as sequences, features dropped.
SELECT name, description,
       CASE WHEN alphabet = 'DNA' THEN 'DNA' WHEN alphabet = 'RNA' THEN 'RNA'
            WHEN alphabet IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet,
       sequence, CAST(length(sequence) AS BIGINT) AS length
FROM annotated_records
