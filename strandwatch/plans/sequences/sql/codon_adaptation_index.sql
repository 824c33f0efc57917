-- with: gene_codons
WITH owned AS (
    SELECT * FROM gene_codons JOIN fasta_files USING (file_id) WHERE organism IS NOT NULL
), weights AS (
    SELECT organism, codon, count(*) / max(count(*)) OVER (PARTITION BY organism, amino_acid) AS weight
    FROM owned
    WHERE amino_acid IN (SELECT amino_acid FROM standard_code GROUP BY amino_acid HAVING count(*) > 1)
    GROUP BY organism, codon, amino_acid
)
SELECT file_id, header_line_no, start_pos, organism, count(weight) AS n_scored,
       exp(avg(ln(weight))) AS adaptation
FROM owned LEFT JOIN weights USING (organism, codon)
GROUP BY ALL
