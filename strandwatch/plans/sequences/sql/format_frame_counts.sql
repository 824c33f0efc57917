-- with: drop_zero_counts
SELECT *, '(' || amino_acid || ',' || n || ')' AS report_line FROM drop_zero_counts
