"""Parse codon tables from text lines (``code_file, line_no, line``) into dictionaries.

The line format is ``name <TAB> symbol <TAB> codon, codon, ...``. Consecutive tabs count as one delimiter.
With ``compat``, every tab is a delimiter, as existing reports expect, so a double tab shifts the
fields and the symbol is parsed as the codon list.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    regexp_replace,
    size,
    split,
    struct,
    trim,
)

from strandwatch.functions.dna import is_blank
from strandwatch.functions.genetic_code import (
    NAMES,
    STANDARD_CODE_FILE,
    STANDARD_SYMBOLS,
    TRIPLETS,
)


class AminoAcid(NamedTuple):
    name: str
    symbol: str


GeneticCode = dict[str, AminoAcid]


def _strip_trailing_tabs() -> Column:
    return regexp_replace("line", r"\t++\z", "")


def _split_fields(compat: bool) -> Column:
    return split(_strip_trailing_tabs(), r"\t" if compat else r"\t+")


def _is_malformed(compat: bool) -> Column:
    return ~is_blank(col("line")) & (size(_split_fields(compat)) < 3)


def find_malformed_code_lines(lines: DataFrame, *, compat: bool = False) -> DataFrame:
    """The lines that make their file unusable: not blank, yet with fewer than three fields."""
    return lines.filter(_is_malformed(compat))


def parse_codons(lines: DataFrame, *, compat: bool = False) -> DataFrame:
    """Parse lines into ``code_file, codon, amino_acid, symbol, line_no``, one row per listed codon."""
    name, symbol, codons = (get(_split_fields(compat), index) for index in range(3))
    parsed_codons = lines.withColumn("codon", explode(split(codons, ","))).select(
        "code_file",
        trim("codon").alias("codon"),
        trim(name).alias("amino_acid"),
        trim(symbol).alias("symbol"),
        "line_no",
    )
    return parsed_codons.filter(col("codon") != "")


def resolve_codon_table(parsed_codons: DataFrame) -> DataFrame:
    """Deduplicate by file and codon, keeping the definition with the highest line number."""
    last_definition = F.max(struct("line_no", "amino_acid", "symbol")).alias("last")
    resolved = parsed_codons.groupBy("code_file", "codon").agg(last_definition)
    return resolved.select(
        "code_file", "codon", "last.amino_acid", "last.symbol", "last.line_no"
    )


def find_valid_code_files(lines: DataFrame) -> DataFrame:
    """Return the ``code_file`` of every table with no malformed lines."""
    file_status = lines.groupBy("code_file").agg(
        bool_or(_is_malformed(compat=False)).alias("bad")
    )
    return file_status.filter(~col("bad")).select("code_file")


def codon_dictionaries(lines: DataFrame, *, compat: bool = False) -> DataFrame:
    """Return the deduplicated codon dictionaries of all valid files."""
    flagged = lines.withColumn(
        "unusable", bool_or(_is_malformed(compat)).over(Window.partitionBy("code_file"))
    )
    return resolve_codon_table(
        parse_codons(flagged.filter("NOT unusable"), compat=compat)
    )


def get_codon_dictionary(
    lines: DataFrame, code_file: str, *, compat: bool = False
) -> DataFrame:
    """Return ``codon, amino_acid, symbol`` for one file, or no rows if it is unknown or invalid."""
    # A codon table has only a few dozen lines, so coalesce to one partition to resolve it without a shuffle.
    file_lines = lines.filter(col("code_file") == code_file).coalesce(1)
    return codon_dictionaries(file_lines, compat=compat).select(
        "codon", "amino_acid", "symbol"
    )


def standard_code_lines(spark: SparkSession) -> DataFrame:
    """Return the standard genetic code as codon table lines, for callers without a custom table."""
    lines = [
        f"{name}\t{symbol}\t{', '.join(codon for codon in TRIPLETS if STANDARD_SYMBOLS[codon] == symbol)}"
        for symbol, name in NAMES.items()
    ]
    columns = {
        "code_file": [STANDARD_CODE_FILE] * len(lines),
        "line_no": range(1, len(lines) + 1),
        "line": lines,
    }
    return spark.createDataFrame(pa.table(columns))


def standard_dictionary(spark: SparkSession) -> DataFrame:
    return get_codon_dictionary(standard_code_lines(spark), STANDARD_CODE_FILE)


def collect_genetic_code(dictionary: DataFrame) -> GeneticCode:
    """Collect a dictionary's three-character codons to the driver, as a lookup that can be serialized to tasks."""
    rows = dictionary.filter(length("codon") == 3).collect()
    return dict(
        sorted((row.codon, AminoAcid(row.amino_acid, row.symbol)) for row in rows)
    )


def validate_codon_tables(lines: DataFrame) -> DataFrame:
    """Report data quality issues per file. Malformed lines prevent counting; the rest silently distort counts."""
    has_consecutive_tabs = ~is_blank(col("line")) & _strip_trailing_tabs().contains(
        "\t\t"
    )
    format_issues = lines.groupBy("code_file").agg(
        count_if(_is_malformed(compat=False)).alias("n_bad_lines"),
        count_if(has_consecutive_tabs).alias("n_stray_tab_lines"),
    )
    coverage = (
        parse_codons(lines)
        .groupBy("code_file", "codon")
        .agg((F.min("line_no") < F.max("line_no")).alias("redefined"))
        .groupBy("code_file")
        .agg(
            count("*").alias("n_codons"),
            count_if(~col("codon").rlike(r"\A[ACGT]{3}\z")).alias("n_odd"),
            count_if("redefined").alias("n_redefined"),
        )
    )
    return (
        format_issues.join(coverage, "code_file", "left")
        .fillna(0)
        .select(
            "code_file",
            (col("n_bad_lines") == 0).alias("usable"),
            "n_bad_lines",
            "n_stray_tab_lines",
            "n_codons",
            (len(TRIPLETS) - col("n_codons") + col("n_odd")).alias("n_missing"),
            "n_odd",
            "n_redefined",
        )
    )
