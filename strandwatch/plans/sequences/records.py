"""Record-level FASTA queries whose results are independent of line width."""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.operators.sequences import (
    count_variants,
    genes,
    landmarks,
    proteins,
    records,
)
from strandwatch.plans.inputs import (
    code,
    dictionary,
    fasta_files,
    fasta_lines,
    sequences,
)
from strandwatch.sources.reports import write_protein_fasta
from strandwatch.sources.storage import new_work_path, write_table
from strandwatch.sources.tables import read_table


def fasta_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defects in FASTA files that would shift reading frames or distort counts."""
    return records.validate_fasta(fasta_lines(spark, data_dir))


def fasta_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an index of all records with their name, length and base composition."""
    return write_table(
        records.index_records(fasta_lines(spark, data_dir)),
        new_work_path(spark, "record-index"),
    )


def assembly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute N50 and L50 per file. Fragmentation limits how many complete genes can be found."""
    return records.assembly_statistics(
        records.index_records(fasta_lines(spark, data_dir))
    )


def amino_acid_counts_across_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amino acids with reading frames that continue across line breaks within each record."""
    return count_variants.count_across_lines(
        sequences(spark, data_dir), code(spark, data_dir)
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more unknown bases."""
    return landmarks.sequence_gaps(sequences(spark, data_dir))


def amino_acid_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more codons that encode the same amino acid, such as glutamine tracts."""
    return landmarks.amino_acid_repeats(
        sequences(spark, data_dir), code(spark, data_dir)
    )


def stop_codon_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-frame stop codon counts and GC content over 1000-base sliding windows with a 500-base step."""
    return landmarks.stop_codon_track(sequences(spark, data_dir))


def open_reading_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open reading frames (ORFs) of at least 100 codons, from start to stop codon, on both strands."""
    return genes.open_reading_frames(sequences(spark, data_dir))


def best_reading_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's forward frame with the longest run without a stop codon."""
    return genes.best_reading_frame(sequences(spark, data_dir))


def codon_pair_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adjacent codon pair usage in candidate genes with the usage expected from their amino acids."""
    return genes.codon_pair_bias(
        sequences(spark, data_dir), dictionary(spark, data_dir)
    )


def codon_adaptation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each candidate gene matches its organism's preferred codon usage."""
    input_dfs = (
        sequences(spark, data_dir),
        fasta_files(spark, data_dir),
        code(spark, data_dir),
    )
    return genes.codon_adaptation_index(*input_dfs)


def translate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each record in three frames and write the 60-residue lines as a table and as FASTA text."""
    folder = new_work_path(spark, "proteins")
    translated_df = proteins.translate_records(
        sequences(spark, data_dir), code(spark, data_dir)
    )
    stored_df = write_table(translated_df, f"{folder}/table")
    write_protein_fasta(stored_df, f"{folder}/fasta")
    return stored_df


def peptide_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every position where a record encodes one of the peptide probes."""
    probes_df = read_table(spark, data_dir, "peptide_probes")
    return proteins.search_peptides(
        sequences(spark, data_dir), code(spark, data_dir), probes_df
    )


def peptide_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of occurrence counts for eight-residue peptides."""
    return proteins.peptide_spectrum(sequences(spark, data_dir), code(spark, data_dir))
