"""Segment records into coding and non-coding regions using unsupervised gene models.

This follows the self-training approach of classic microbial gene finders. Open reading frames (ORFs) too
long to occur by chance seed a codon usage model for each organism. All ORFs, including short ones, are scored
by their log-odds under that model versus the organism's background triplet frequencies. High-scoring ORFs
become the next training set, and the final set is used to segment the records.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    replace,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from strandwatch.functions.dna import FRAMES
from strandwatch.functions.general import (
    array_sum,
    dot,
    floor_div,
    collection_literal,
    sum_arrays,
)
from strandwatch.functions.genetic_code import (
    STANDARD_CODE_FILE,
    START_CODON,
    STOP_CODONS,
    TRIPLETS,
    opposite_codon,
)
from strandwatch.operators.scaling import join_skewed, with_running_extreme
from strandwatch.operators.sequences.codon_tables import codon_dictionaries
from strandwatch.operators.sequences.genes import (
    count_region_codons,
    find_orfs,
    strand_relative_frame,
    build_triplet_coder,
)
from strandwatch.operators.sequences.records import RECORD_KEY
from strandwatch.operators.sequences.runs import RUN_OVERLAP
from strandwatch.operators.sequences.tallies import count_partial_vectors
from strandwatch.operators.sequences.tiles import Tiling, record_lengths
from strandwatch.operators.sequences.usage import with_organism
from strandwatch.sources.storage import materialize

ORF_KEY = (*RECORD_KEY, "strand", "start_pos", "end_pos")
SEED_CODONS = 130
# Background pseudocount, in codons, that keeps a model from overfitting to a few genes.
PRIOR_CODONS = 200
# Minimum log-odds to call a gene: roughly enough to pick one start out of a few hundred positions.
MIN_SCORE = 6.0
# Range join bin size, in bases. A bin holds only a few dozen ORFs, because ORFs in the same frame never overlap.
NEIGHBOURHOOD_SIZE = 1024


def _reverse_complement_counts(counts_col: str) -> Column:
    """Reorder the 64 triplet counts by reverse complement to get the counts on the opposite strand."""
    indices = collection_literal(
        [TRIPLETS.index(opposite_codon(triplet)) for triplet in TRIPLETS], "array<int>"
    )
    return transform(indices, lambda index: col(counts_col)[index])


def _sum_triplet_counts(counts: DataFrame, output_col: str) -> DataFrame:
    totals = counts.groupBy("organism").agg(
        sum_arrays("counts", len(TRIPLETS)).alias(output_col)
    )
    return totals.withColumn(f"n_{output_col}", array_sum(output_col))


def _background_frequencies(
    tiles: DataFrame, width: int, files: DataFrame
) -> DataFrame:
    """Return ``organism, chances``: Laplace-smoothed triplet frequencies over all positions of both strands."""
    counts = count_partial_vectors(
        tiles, ["file_id"], build_triplet_coder(lenient=True), width, counts=FRAMES
    )
    total = 2 * col("n_seen") + len(TRIPLETS)
    freqs = zip_with(
        "seen",
        _reverse_complement_counts("seen"),
        lambda forward, reverse: (forward + reverse + 1) / total,
    )
    return _sum_triplet_counts(with_organism(counts, files), "seen").select(
        "organism", freqs.alias("chances")
    )


def _score_and_filter_orfs(
    orfs: DataFrame, genes: DataFrame, background: DataFrame
) -> DataFrame:
    """Score ORFs against the codon usage of ``genes`` and keep those scoring at least `MIN_SCORE`."""

    def log_odds(count: Column, background_freq: Column) -> Column:
        return log(
            (count / background_freq + PRIOR_CODONS)
            / (col("n_in_genes") + PRIOR_CODONS)
        )

    models = _sum_triplet_counts(genes, "in_genes").join(background, "organism")
    models = models.select(
        "organism", zip_with("in_genes", "chances", log_odds).alias("weights")
    )
    scored = (
        join_skewed(orfs, models, ["organism"])
        .groupBy(*ORF_KEY)
        .agg(F.sum(dot("counts", "weights")).alias("score"))
    )
    return materialize(scored.filter(col("score") >= MIN_SCORE))


def _drop_shadow_orfs(scored_orfs: DataFrame) -> DataFrame:
    """Drop ORFs whose midpoint lies within a higher-scoring ORF, as genes produce spurious ORFs in other frames."""
    midpoint = floor_div(col("start_pos") + col("end_pos"), 2)
    bins = sequence(
        floor_div("start_pos", NEIGHBOURHOOD_SIZE),
        floor_div("end_pos", NEIGHBOURHOOD_SIZE),
    )
    binned_orfs = scored_orfs.select(
        *RECORD_KEY,
        explode(bins).alias("area"),
        struct("start_pos", "end_pos", "score").alias("rival"),
    )
    return (
        scored_orfs.withColumn("area", floor_div(midpoint, NEIGHBOURHOOD_SIZE))
        .join(binned_orfs, [*RECORD_KEY, "area"])
        .filter(midpoint.between(col("rival.start_pos"), col("rival.end_pos")))
        .groupBy(*ORF_KEY, "score")
        .agg(F.max("rival.score").alias("best"))
        .filter(col("score") == col("best"))
        .drop("best")
    )


def _build_segments(genes: DataFrame, lengths: DataFrame, block_size: int) -> DataFrame:
    """Split each record into genes and intergenic regions. Overlaps are trimmed from the later gene in whole codons."""
    start = col("start_pos")
    end = col("end_pos")
    prev_max_end = zeroifnull("reached")
    genes_with_frame = join_skewed(genes, lengths, RECORD_KEY).withColumn(
        "frame", strand_relative_frame()
    )
    end_sentinels = lengths.withColumn("start_pos", col("n_bases") + 1)
    intervals = with_running_extreme(
        materialize(
            genes_with_frame.unionByName(end_sentinels, allowMissingColumns=True)
        ),
        "reached",
        end,
        keys=RECORD_KEY,
        order="start_pos",
        block_size=block_size,
        exclusive=True,
    )
    trimmed_start = greatest(
        start, prev_max_end + 1 + pmod(start - prev_max_end - 1, 3)
    )
    null = lit(None)
    # A gene trimmed to less than one codon is dropped, and its remaining bases are marked non-coding.
    intergenic = (
        prev_max_end + 1,
        least(trimmed_start - 1, end),
        lit(False),
        null,
        null,
        null,
    )
    gene = (trimmed_start, end, lit(True), "strand", "frame", "score")
    segments = stack(lit(2), *intergenic, *gene).alias(
        "start_pos", "end_pos", "is_coding", "strand", "frame", "score"
    )
    return intervals.select(*RECORD_KEY, segments).filter(start <= end)


def _find_orfs_by_code(
    tiles: DataFrame,
    width: int,
    files: DataFrame,
    code_lines: DataFrame,
    min_codons: int,
) -> DataFrame:
    """Find ORFs using the stop codons of each file's codon table. Files with the same stops are searched together."""
    standard_stops = ",".join(STOP_CODONS)
    codon = replace(upper("codon"), lit("U"), lit("T"))
    is_stop = (col("symbol") == "*") & codon.isin(*TRIPLETS) & (codon != START_CODON)
    stops = array_join(sort_array(collect_set(codon)), ",").alias("stops")
    tables = (
        codon_dictionaries(code_lines).filter(is_stop).groupBy("code_file").agg(stops)
    )
    file_codes = (
        tiles.select("file_id")
        .distinct()
        .join(files.select("file_id", "code_file"), "file_id", "left")
    )
    nonstandard = file_codes.fillna(STANDARD_CODE_FILE).join(
        tables.filter(col("stops") != standard_stops), "code_file"
    )
    nonstandard = materialize(nonstandard.select("file_id", "stops"))

    tiles_by_stops = {standard_stops: tiles.join(nonstandard, "file_id", "left_anti")}
    for (stops_csv,) in nonstandard.select("stops").distinct().collect():
        tiles_by_stops[stops_csv] = tiles.join(
            nonstandard.filter(col("stops") == stops_csv), "file_id", "left_semi"
        )
    orf_dfs = (
        find_orfs(
            group_tiles,
            width,
            min_codons=min_codons,
            lenient=True,
            stops=stops_csv.split(","),
        )
        for stops_csv, group_tiles in tiles_by_stops.items()
    )
    return reduce(DataFrame.union, orf_dfs)


def segment_records(
    lines: DataFrame,
    files: DataFrame,
    code_lines: DataFrame,
    min_codons: int = 50,
    refinements: int = 1,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``*RECORD_KEY, start_pos, end_pos, is_coding, strand, frame, score``; the last three are null if non-coding.

    The segments cover every base of every record exactly once. ``score`` is a gene's natural log-odds.
    Files without a registered organism share one model. Genes end at the stop codons of their file's codon
    table, falling back to the standard ones if that table is unknown, invalid or has no stop codons.
    """
    tiles = materialize(tiling.tiles(lines, RUN_OVERLAP))
    background = materialize(_background_frequencies(tiles, tiling.width, files))
    orfs = with_organism(
        _find_orfs_by_code(tiles, tiling.width, files, code_lines, min_codons), files
    )
    strand_counts = when(col("strand") == "+", col("counts")).otherwise(
        _reverse_complement_counts("counts")
    )
    orfs = materialize(
        count_region_codons(tiles, tiling.width, orfs, lenient=True).withColumn(
            "counts", strand_counts
        )
    )

    genes = _drop_shadow_orfs(
        _score_and_filter_orfs(
            orfs, orfs.filter(col("n_codons") >= SEED_CODONS), background
        )
    )
    for _ in range(refinements):
        genes = _drop_shadow_orfs(
            _score_and_filter_orfs(
                orfs, orfs.join(genes, list(ORF_KEY), "left_semi"), background
            )
        )
    return _build_segments(genes, record_lengths(tiles), block_size=1000 * tiling.width)
