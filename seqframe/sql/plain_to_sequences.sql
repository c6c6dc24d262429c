-- Plain FASTA records as sequences; description from the description-line property.
SELECT name, annotation['description_line'] AS description,
       CASE WHEN alphabet = 'DNA' THEN 'DNA' WHEN alphabet = 'RNA' THEN 'RNA'
            WHEN alphabet IN ('PROTEIN', 'PROTEIN-TERM') THEN 'PROTEIN' END AS alphabet,
       sequence, CAST(length(sequence) AS BIGINT) AS length
FROM plain_records
WHERE NOT (name IS NULL AND alphabet IS NULL AND sequence IS NULL AND annotation IS NULL)
