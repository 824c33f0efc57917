-- with: split_reading_frames, codon_dictionaries
SELECT t.file_id, amino_acid, d.code_file,
       count(*) FILTER (frame = 1) AS rf1, count(*) FILTER (frame = 2) AS rf2,
       count(*) FILTER (frame = 3) AS rf3
FROM split_reading_frames t
LEFT JOIN fasta_files f ON f.file_id = t.file_id
JOIN codon_dictionaries d ON d.code_file = coalesce(f.code_file, 'standard.txt') AND d.codon = t.codon
WHERE length(t.codon) = 3
GROUP BY ALL
