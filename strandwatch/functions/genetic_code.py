"""The standard genetic code."""

from itertools import product

BASES = "ACGT"
NUCLEOTIDES = "ACGTU"
TRIPLETS = tuple("".join(letters) for letters in product(BASES, repeat=3))

START_CODON = "ATG"
STOP_CODONS = ("TAA", "TAG", "TGA")
STOP_NAME = "Stop codons"
STANDARD_CODE_FILE = "standard.txt"

# Maps one-letter amino-acid symbols to the display names used in reports.
NAMES = {
    "A": "Alanine",
    "C": "Cysteine",
    "D": "Aspartic acid",
    "E": "Glutamic acid",
    "F": "Phenylalanine",
    "G": "Glycine",
    "H": "Histidine",
    "I": "Isoleucine",
    "K": "Lysine",
    "L": "Leucine",
    "M": "Methionine",
    "N": "Asparagine",
    "P": "Proline",
    "Q": "Glutamine",
    "R": "Arginine",
    "S": "Serine",
    "T": "Threonine",
    "V": "Valine",
    "W": "Tryptophan",
    "Y": "Tyrosine",
    "*": STOP_NAME,
}
RESIDUES = "".join(symbol for symbol in NAMES if symbol != "*")

# Amino-acid symbol for each codon, in the conventional order TTT, TTC, TTA, TTG, TCT, ...
_SYMBOLS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
STANDARD_SYMBOLS = dict(
    zip(("".join(bases) for bases in product("TCAG", repeat=3)), _SYMBOLS, strict=True)
)


def opposite_codon(codon: str) -> str:
    """Return the reverse complement of a codon."""
    return codon[::-1].translate(str.maketrans("ACGT", "TGCA"))
