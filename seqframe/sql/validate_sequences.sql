-- Sequences valid for their alphabet, as plain records.
SELECT name,
       CASE alphabet WHEN 'PROTEIN' THEN 'PROTEIN-TERM' ELSE alphabet END AS alphabet,
       CASE alphabet WHEN 'PROTEIN' THEN upper(sequence) ELSE lower(sequence) END AS sequence,
       CASE WHEN description IS NOT NULL THEN MAP {'description_line': description}
            ELSE CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) END AS annotation
FROM sequences
WHERE alphabet IN ('DNA', 'RNA', 'PROTEIN') AND sequence IS NOT NULL
  AND NOT (alphabet = 'DNA' AND regexp_matches(sequence, '[^acgtrymkswhbvdnACGTRYMKSWHBVDN-]'))
  AND NOT (alphabet = 'RNA' AND regexp_matches(sequence, '[^acgurymkswhbvdnACGURYMKSWHBVDN-]'))
  AND NOT (alphabet = 'PROTEIN' AND regexp_matches(sequence, '[^A-Za-z*-]'))
