-- with: split_reading_frames
WITH shares AS (
    SELECT organism, codon, count(*) / sum(count(*)) OVER (PARTITION BY organism) AS share
    FROM split_reading_frames JOIN fasta_files USING (file_id)
    WHERE organism IS NOT NULL AND regexp_full_match(codon, '[ACGT]{3}')
    GROUP BY organism, codon
)
SELECT a.organism AS organism_a, b.organism AS organism_b,
       1 - coalesce(sum(least(a.share, b.share)) FILTER (a.codon = b.codon), 0) AS distance
FROM shares a JOIN shares b ON a.organism < b.organism
GROUP BY ALL
