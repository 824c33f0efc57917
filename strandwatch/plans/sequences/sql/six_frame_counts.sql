-- with: standard_code
WITH strands AS (
    SELECT unnest(['+', '-']) AS strand,
           unnest([line, translate(array_to_string(list_reverse(string_split(line, '')), ''), 'ACGT', 'TGCA')])
               AS bases
    FROM fasta_lines WHERE NOT starts_with(line, '>')
)
SELECT strand, ((pos - 1) % 3 + 1)::INT AS frame, amino_acid, count(*) AS n
FROM (SELECT *, unnest(generate_series(1, length(bases) - 2)) AS pos FROM strands)
JOIN standard_code ON codon = substr(bases, pos, 3)
GROUP BY ALL
