-- with: codon_dictionaries
SELECT codon, amino_acid, symbol FROM codon_dictionaries WHERE code_file = 'standard.txt'
