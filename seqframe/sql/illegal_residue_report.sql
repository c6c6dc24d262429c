-- Sequences holding a symbol outside their alphabet: first one, its position, and the count.
WITH r AS (
  SELECT name, alphabet, sequence,
         CASE alphabet WHEN 'DNA' THEN 'acgtrymkswhbvdnACGTRYMKSWHBVDN-'
                       WHEN 'RNA' THEN 'acgurymkswhbvdnACGURYMKSWHBVDN-'
                       ELSE 'A-Za-z*-' END AS legal
  FROM sequences WHERE alphabet IN ('DNA', 'RNA', 'PROTEIN') AND sequence IS NOT NULL),
p AS (
  SELECT *, length(regexp_extract(sequence, '^[' || legal || ']*')) + 1 AS position,
         length(regexp_replace(sequence, '[' || legal || ']', '', 'g')) AS n_illegal
  FROM r)
SELECT name, alphabet, CAST(position AS BIGINT) AS position, substr(sequence, position, 1) AS symbol,
       CAST(n_illegal AS BIGINT) AS n_illegal
FROM p WHERE n_illegal > 0
