"""Queries for codon tables and for counts whose reading frames restart on every line."""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.jobs.sequence_tables import (
    FileCountStore,
    count_registered_files,
    load_codon_dictionaries,
)
from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.operators.sequences import (
    codon_tables,
    count_variants,
    file_counts,
    proteins,
    usage,
)
from strandwatch.plans.inputs import (
    code,
    code_lines,
    dictionary,
    fasta_files,
    fasta_lines,
    sequence_text,
)
from strandwatch.sources.storage import new_work_path
from strandwatch.sources.tables import read_table, stream_table
from strandwatch.streaming.runs import StreamRun
from strandwatch.streaming.sequence_totals import maintain_amino_acid_totals

STRAY_TAB_CODE_FILE = "stray_tab.txt"


def codon_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lookup table from all usable codon tables and quarantine the invalid lines of the others."""
    return load_codon_dictionaries(
        code_lines(spark, data_dir), new_work_path(spark, "dictionaries")
    )


def codon_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors in each codon table that would make a count fail or silently drop an amino acid."""
    return codon_tables.validate_codon_tables(code_lines(spark, data_dir))


def amino_acid_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amino acids in each file using its registered codon table."""
    tables = (
        fasta_lines(spark, data_dir),
        fasta_files(spark, data_dir),
        code_lines(spark, data_dir),
    )
    return count_registered_files(*tables, new_work_path(spark, "file-counts"))


def amino_acid_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial per-file counts, upsert all later revisions and return the stored counts."""
    store = FileCountStore(new_work_path(spark, "count-store"), code(spark, data_dir))
    store.load(fasta_lines(spark, data_dir))
    store.revise(read_table(spark, data_dir, "fasta_revisions"))
    return store.counts(spark)


def stream_amino_acid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sequence lines and return the corrected report's final totals."""
    lines = stream_table(spark, data_dir, "fasta_lines")
    run = StreamRun.once(spark, "amino-acid-totals")
    return maintain_amino_acid_totals(lines, dictionary(spark, data_dir), run).final(
        spark
    )


def unmatched_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens the count skips in each file and frame, by reason."""
    return file_counts.audit_tokens(fasta_lines(spark, data_dir), code(spark, data_dir))


def frame_bias_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each file's amino-acid composition differs between reading frames."""
    return file_counts.frame_bias(
        file_counts.count_by_file(fasta_lines(spark, data_dir), code(spark, data_dir))
    )


def legacy_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both jobs' legacy counts with the corrected counts when the codon table has a stray tab."""
    lines = sequence_text(spark, data_dir, headers=True)
    return count_variants.compare_compat_counts(
        lines, code_lines(spark, data_dir), STRAY_TAB_CODE_FILE
    )


def six_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amino acids in the three reading frames of both DNA strands."""
    return count_variants.six_frame_counts(
        sequence_text(spark, data_dir), dictionary(spark, data_dir)
    )


def soft_mask_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report's amino-acid counts with those it omits in soft-masked (lowercase) repeats."""
    return count_variants.soft_mask_counts(
        sequence_text(spark, data_dir), dictionary(spark, data_dir)
    )


def genetic_code_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amino-acid totals under each codon table with those under the standard table."""
    return count_variants.compare_genetic_codes(
        sequence_text(spark, data_dir), code_lines(spark, data_dir)
    )


def sampled_amino_acid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amino-acid counts and their standard errors from a 10% random sample of lines."""
    return count_variants.estimate_counts_from_sample(
        fasta_lines(spark, data_dir), code(spark, data_dir), fraction=0.1
    )


def codon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute synonymous codon usage for each organism."""
    return usage.codon_usage(
        fasta_lines(spark, data_dir),
        fasta_files(spark, data_dir),
        code(spark, data_dir),
    )


def organism_codon_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between organisms' codon frequencies."""
    return usage.organism_distances(
        fasta_lines(spark, data_dir), fasta_files(spark, data_dir)
    )


def approx_distinct_peptides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct eight-residue peptides encoded by each organism's lines."""
    lines = repartition_if_needed(
        fasta_lines(spark, data_dir).select("file_id", "line")
    )
    return proteins.estimate_distinct_peptides(
        lines, fasta_files(spark, data_dir), code(spark, data_dir)
    )
