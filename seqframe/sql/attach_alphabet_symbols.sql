-- Each sequence with its alphabet's legal symbols (protein without the stop).
SELECT name, description, alphabet, sequence, length,
       CASE alphabet WHEN 'DNA' THEN 'acgtrymkswhbvdn-' WHEN 'RNA' THEN 'acgurymkswhbvdn-'
                     WHEN 'PROTEIN' THEN 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-' END AS symbols
FROM sequences
