-- Staged FASTQ records as reads: name is the header up to its first space.
SELECT split_part(description, ' ', 1) AS name,
       description,
       'DNA' AS alphabet,
       sequence,
       CAST(length(sequence) AS BIGINT) AS length,
       quality AS quality_scores
FROM fastq_records
WHERE NOT (description IS NULL AND sequence IS NULL AND quality IS NULL)
