"""Codon usage per organism and file, counted over the three reading frames of every non-header line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    zeroifnull,
    zip_with,
)

from strandwatch.functions.dna import FRAME_COLUMNS, FRAMES, sum_frame_counts
from strandwatch.functions.general import array_sum, collection_literal, sum_arrays
from strandwatch.functions.genetic_code import TRIPLETS
from strandwatch.functions.triplet_coder import TripletCoder
from strandwatch.operators.scaling import join_skewed
from strandwatch.operators.sequences.codon_tables import GeneticCode
from strandwatch.operators.sequences.tallies import (
    LONG_LINE_LENGTH,
    split_long_lines,
    sum_frames,
    count_partial_from_lines,
    count_partial_vectors,
)
from strandwatch.sources.storage import materialize

UNKNOWN_ORGANISM = "unknown"
ORGANISMS_PER_BLOCK = 512


def with_organism(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add each file's ``organism`` from the file registry, defaulting to ``unknown``."""
    joined = join_skewed(df, files.select("file_id", "organism"), ["file_id"], "left")
    return joined.fillna({"organism": UNKNOWN_ORGANISM})


def codon_usage(
    lines: DataFrame, files: DataFrame, genetic_code: GeneticCode
) -> DataFrame:
    """Compute counts (including zeros), rate per thousand and relative synonymous usage per organism and codon."""
    codon_to_amino_acid = collection_literal(
        {codon: amino_acid.name for codon, amino_acid in genetic_code.items()},
        "map<string, string>",
    )
    counts = (
        with_organism(
            count_partial_from_lines(
                lines, ["file_id"], TripletCoder.of_codons(genetic_code)
            ),
            files,
        )
        .groupBy("organism", "label")
        .agg(*sum_frames())
        .groupBy("organism")
        .agg(
            map_from_entries(
                collect_list(struct("label", struct(*FRAME_COLUMNS)))
            ).alias("seen")
        )
        .select("*", explode(codon_to_amino_acid).alias("codon", "amino_acid"))
        .withColumns(
            {
                name: zeroifnull(col("seen")[col("codon")][name])
                for name in FRAME_COLUMNS
            }
        )
        .drop("seen")
    )
    codon_count = sum_frame_counts()
    return counts.withColumns(
        {
            "per_thousand": 1000.0
            * codon_count
            / F.sum(codon_count).over(Window.partitionBy("organism")),
            "relative_usage": try_divide(
                codon_count,
                avg(codon_count).over(Window.partitionBy("organism", "amino_acid")),
            ),
        }
    )


def _partial_profiles(lines: DataFrame) -> DataFrame:
    coder = TripletCoder.of_codons(TRIPLETS)
    return count_partial_vectors(
        split_long_lines(lines), ["file_id"], coder, LONG_LINE_LENGTH, counts=FRAMES
    )


def _merge_profiles(partial_counts: DataFrame, key: str) -> DataFrame:
    return (
        partial_counts.groupBy(key)
        .agg(
            sum_arrays("counts", len(TRIPLETS)).alias("counts"),
            F.sum(array_sum("counts")).alias("n"),
        )
        .filter(col("n") > 0)
        .select(
            key,
            col("n").cast("long").alias("n_codons"),
            expr("transform(counts, c -> c / n) AS shares"),
        )
    )


def file_profiles(lines: DataFrame) -> DataFrame:
    """Return ``file_id, n_codons, shares``: relative frequencies of the 64 `TRIPLETS` in each file that has any."""
    return _merge_profiles(_partial_profiles(lines), "file_id")


def organism_distances(
    lines: DataFrame, files: DataFrame, block_size: int = ORGANISMS_PER_BLOCK
) -> DataFrame:
    """Compute pairwise total variation distances between the triplet profiles of registered organisms.

    The output requires all pairs, so each organism is first aggregated to one row of 64 frequencies. The
    self-join is keyed on pairs of blocks, so that the number of join keys grows with the number of organisms.
    """
    partial_counts = _partial_profiles(lines).join(
        files.select("file_id", "organism").dropna(), "file_id"
    )
    profiles = materialize(_merge_profiles(partial_counts, "organism").drop("n_codons"))
    n_blocks = profiles.count() // block_size + 1
    block_columns = pmod(F.hash("organism"), n_blocks), explode(
        sequence(lit(0), lit(n_blocks - 1))
    )
    replicated = profiles.select("organism", "shares", *block_columns)
    join_keys = ["block_a", "block_b"]
    distance = (
        array_sum(zip_with("shares_a", "shares_b", lambda a, b: F.abs(a - b))) / 2
    )
    return (
        replicated.toDF("organism_a", "shares_a", *join_keys)
        .repartition(n_blocks, *join_keys)
        .join(
            replicated.toDF("organism_b", "shares_b", *reversed(join_keys)).hint(
                "shuffle_hash"
            ),
            join_keys,
        )
        .filter(col("organism_a") < col("organism_b"))
        .select("organism_a", "organism_b", distance.alias("distance"))
    )
