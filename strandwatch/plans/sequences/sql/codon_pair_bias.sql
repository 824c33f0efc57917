-- with: gene_codons
WITH shares AS (
    SELECT codon, amino_acid, count(*) / sum(count(*)) OVER (PARTITION BY amino_acid) AS share
    FROM gene_codons GROUP BY codon, amino_acid
), pairs AS (
    SELECT a.codon AS codon_a, b.codon AS codon_b, count(*) AS n
    FROM gene_codons a JOIN gene_codons b
      ON a.file_id = b.file_id AND a.header_line_no = b.header_line_no AND a.start_pos = b.start_pos
     AND a.pos + 3 = b.pos
    GROUP BY ALL
)
SELECT *, n / expected AS bias
FROM (
    SELECT codon_a, codon_b, n,
           sum(n) OVER (PARTITION BY a.amino_acid, b.amino_acid) * a.share * b.share AS expected
    FROM pairs JOIN shares a ON a.codon = codon_a JOIN shares b ON b.codon = codon_b
)
