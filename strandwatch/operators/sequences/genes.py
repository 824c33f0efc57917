"""Gene candidates: open reading frame (ORF) detection and codon usage metrics."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from strandwatch.functions.dna import FRAME_COLUMNS, ascii_slice, frame_at
from strandwatch.functions.general import dot, floor_div, collection_literal, sum_arrays
from strandwatch.functions.genetic_code import (
    BASES,
    START_CODON,
    STOP_CODONS,
    TRIPLETS,
    opposite_codon,
)
from strandwatch.functions.triplet_coder import TripletCoder
from strandwatch.operators.scaling import join_skewed
from strandwatch.operators.sequences.codon_tables import GeneticCode
from strandwatch.operators.sequences.records import RECORD_KEY
from strandwatch.operators.sequences.runs import RUN_OVERLAP, RunRule, find_runs
from strandwatch.operators.sequences.tallies import (
    sum_frames,
    count_partial,
    count_partial_vectors,
)
from strandwatch.operators.sequences.tiles import Tiling, record_lengths
from strandwatch.sources.storage import materialize

MIN_CODONS = 100
GENE_KEY = (*RECORD_KEY, "start_pos")

REVERSE_STRAND_STOPS = tuple(map(opposite_codon, STOP_CODONS))


def build_triplet_coder(
    lenient: bool = False, *, ambiguous: bool = False
) -> TripletCoder:
    """Build a coder for the 64 `TRIPLETS`. With ``lenient``, soft-masked bases and RNA are treated as plain DNA.

    With ``ambiguous``, a triplet with exactly one ambiguous base is also labelled, so it doesn't break a run.
    """

    def get_label(token: str) -> str | None:
        triplet = token.upper().replace("U", "T")
        n_bases = sum(letter in BASES for letter in triplet)
        return (
            triplet
            if n_bases == 3
            else "ambiguous" if ambiguous and n_bases == 2 and len(token) == 3 else None
        )

    return TripletCoder("ACGTUacgtu" if lenient else BASES, get_label)


def find_orfs(
    tiles: DataFrame,
    width: int,
    strands: str = "+-",
    min_codons: int = MIN_CODONS,
    *,
    lenient: bool = False,
    stops: Collection[str] = STOP_CODONS,
) -> DataFrame:
    """Return ``*RECORD_KEY, strand, start_pos, end_pos, n_codons`` for the longest ORF ending at each stop codon.

    The reverse strand is never built. Its ORFs appear on the forward strand as a reverse-complemented stop codon
    followed by a reverse-complemented start codon. With ``lenient``, ORFs may contain soft-masked bases, RNA and
    triplets with one ambiguous base (see `build_triplet_coder`).
    """
    reverse_stops = set(map(opposite_codon, stops))
    rules = {
        "+": RunRule(
            "+",
            joins=lambda previous, current: previous not in stops,
            flags=lambda codon: int(codon in stops),
            anchor=START_CODON,
            min_length=min_codons,
        ),
        "-": RunRule(
            "-",
            joins=lambda previous, current: current not in reverse_stops,
            flags=lambda codon: int(codon in reverse_stops),
            anchor=opposite_codon(START_CODON),
            min_length=min_codons,
        ),
    }
    runs = find_runs(
        tiles,
        width,
        build_triplet_coder(lenient, ambiguous=lenient),
        [rules[strand] for strand in strands],
    )
    is_forward = col("rule") == "+"
    start = when(is_forward, col("first_anchor")).otherwise(col("start_pos"))
    end = when(is_forward, col("start_pos") + 3 * col("length") - 1).otherwise(
        col("last_anchor") + 2
    )
    orfs = runs.filter(col("flags") != 0).select(
        *RECORD_KEY,
        col("rule").alias("strand"),
        start.alias("start_pos"),
        end.alias("end_pos"),
        floor_div(end - start + 1, 3).alias("n_codons"),
    )
    return orfs.filter(col("n_codons") >= min_codons)


def strand_relative_frame() -> Column:
    """Return a region's frame on its own strand, from ``strand, start_pos, end_pos`` and the record's ``n_bases``."""
    reverse_start = col("n_bases") - col("end_pos") + 1
    return frame_at(
        when(col("strand") == "+", col("start_pos")).otherwise(reverse_start)
    )


def open_reading_frames(
    lines: DataFrame, min_codons: int = MIN_CODONS, tiling: Tiling = Tiling()
) -> DataFrame:
    """Find ORFs on both strands. Positions are forward-strand coordinates; frames are relative to the ORF's strand."""
    tiles = tiling.tiles(lines, RUN_OVERLAP)
    orfs = join_skewed(
        find_orfs(tiles, tiling.width, min_codons=min_codons),
        record_lengths(tiles),
        RECORD_KEY,
    )
    return orfs.select(
        *RECORD_KEY,
        "strand",
        "start_pos",
        "end_pos",
        strand_relative_frame().alias("frame"),
        "n_codons",
    )


def best_reading_frame(lines: DataFrame, tiling: Tiling = Tiling()) -> DataFrame:
    """Return each record's longest run of non-stop ACGT triplets and the total stop codon count in that frame."""
    tiles = tiling.tiles(lines, RUN_OVERLAP)
    non_stop_coder = TripletCoder.of_codons(set(TRIPLETS) - set(STOP_CODONS))
    runs = find_runs(tiles, tiling.width, non_stop_coder, [RunRule(longest_only=True)])
    longest_run = F.min(
        struct(-col("length"), "frame", "start_pos", col("length").alias("n_codons"))
    )
    stop_counts = count_partial(
        tiles, RECORD_KEY, TripletCoder.of_codons(STOP_CODONS), tiling.width
    )
    n_stops = zeroifnull(get(array(*FRAME_COLUMNS), col("best.frame") - 1))
    return (
        runs.groupBy(*RECORD_KEY)
        .agg(longest_run.alias("best"))
        .join(
            stop_counts.groupBy(*RECORD_KEY).agg(*sum_frames()),
            list(RECORD_KEY),
            "left",
        )
        .select(
            *RECORD_KEY,
            "best.frame",
            "best.start_pos",
            "best.n_codons",
            n_stops.alias("n_stops"),
        )
    )


def split_regions_by_tile(
    tiles: DataFrame, width: int, regions: DataFrame, extra_codons: int = 0
) -> DataFrame:
    """Split codon-aligned regions into one row per tile in which one of their codons starts, and add ``bases``.

    Each segment starts on a codon boundary and includes ``extra_codons`` from the next segment, which
    requires a tile overlap of ``2 + 3 * extra_codons``.
    """
    start = col("start_pos")
    end = col("end_pos")
    tile_start = col("tile_start")
    tile_starts = sequence(
        floor_div(start - 1, width) * width, end - 3, lit(width).cast("long")
    )
    first_pos = greatest(start, tile_start + frame_at(start))
    last_pos = least(end, tile_start + width + frame_at(start) - 1 + 3 * extra_codons)
    return (
        regions.withColumn("tile_start", explode(tile_starts))
        .join(tiles, [*RECORD_KEY, "tile_start"])
        .select(
            *regions.columns,
            substr("bases", first_pos - tile_start, last_pos - first_pos + 1).alias(
                "bases"
            ),
        )
    )


def count_region_codons(
    tiles: DataFrame, width: int, regions: DataFrame, *, lenient: bool = False
) -> DataFrame:
    """Add ``counts``: each region's partial codon counts for the 64 `TRIPLETS`, read on the forward strand."""
    coder = build_triplet_coder(lenient)
    return count_partial_vectors(
        split_regions_by_tile(tiles, width, regions),
        regions.columns,
        coder,
        width,
        counts=[1],
    )


def codon_pair_bias(
    lines: DataFrame,
    codon_table: DataFrame,
    min_codons: int = MIN_CODONS,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Compare adjacent codon pair counts in forward ORFs with the counts expected from their amino acid pairs."""
    tiles = tiling.tiles(lines, RUN_OVERLAP)
    genes = split_regions_by_tile(
        tiles,
        tiling.width,
        find_orfs(tiles, tiling.width, "+", min_codons),
        extra_codons=1,
    )
    # Every codon except the stop starts exactly one pair, so codon counts can be derived from the 4096 pair counts.
    pair_counts = materialize(
        genes.filter(octet_length("bases") >= 6)
        .select(col("bases").cast("binary"))
        .withColumn(
            "position", explode(sequence(lit(1), octet_length("bases") - 5, lit(3)))
        )
        .groupBy(ascii_slice(col("bases"), col("position"), 6).alias("pair"))
        .agg(F.count("*").alias("n"))
        .select(
            substring("pair", 1, 3).alias("codon_a"),
            substring("pair", 4, 3).alias("codon_b"),
            "n",
        )
    ).coalesce(1)
    codon_shares = (
        pair_counts.groupBy(col("codon_a").alias("codon"))
        .agg(F.sum("n").alias("n"))
        .join(codon_table, "codon")
        .select(
            "codon",
            "amino_acid",
            col("n") / F.sum("n").over(Window.partitionBy("amino_acid")),
        )
    )
    n_amino_acid_pairs = F.sum("n").over(Window.partitionBy("name_a", "name_b"))
    return (
        pair_counts.join(codon_shares.toDF("codon_a", "name_a", "share_a"), "codon_a")
        .join(codon_shares.toDF("codon_b", "name_b", "share_b"), "codon_b")
        .select(
            "codon_a",
            "codon_b",
            "n",
            (n_amino_acid_pairs * col("share_a") * col("share_b")).alias("expected"),
        )
        .withColumn("bias", col("n") / col("expected"))
    )


def codon_adaptation_index(
    lines: DataFrame,
    files: DataFrame,
    code: GeneticCode,
    min_codons: int = MIN_CODONS,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Compute the codon adaptation index (Sharp and Li) of each forward ORF.

    A codon's weight is its count divided by that of its most frequent synonym, across all forward ORFs of
    the organism. Stop codons and codons without synonyms are not scored.
    """
    tiles = tiling.tiles(lines, RUN_OVERLAP)
    orfs = find_orfs(tiles, tiling.width, "+", min_codons).select(*GENE_KEY, "end_pos")
    orfs = join_skewed(orfs, files.select("file_id", "organism").dropna(), ["file_id"])
    codon_counts = materialize(count_region_codons(tiles, tiling.width, orfs))

    def get_synonym_indices(triplet: str) -> list[int]:
        synonyms = [
            codon
            for codon in code
            if triplet in code and code[codon].name == code[triplet].name
        ]
        is_scored = len(synonyms) > 1 and triplet not in STOP_CODONS
        return (
            [TRIPLETS.index(codon) for codon in synonyms if codon in TRIPLETS]
            if is_scored
            else []
        )

    synonym_indices = collection_literal(
        [get_synonym_indices(triplet) for triplet in TRIPLETS], "array<array<int>>"
    )
    is_scored = collection_literal(
        [int(bool(get_synonym_indices(triplet))) for triplet in TRIPLETS], "array<int>"
    )

    def compute_log_weight(count: Column, codon_index: Column) -> Column:
        max_synonym_count = array_max(
            transform(synonym_indices[codon_index], lambda index: col("totals")[index])
        )
        return zeroifnull(log(try_divide(count, max_synonym_count)))

    weights = codon_counts.groupBy("organism").agg(
        sum_arrays("counts", len(TRIPLETS)).alias("totals")
    )
    weights = weights.select(
        "organism", transform("totals", compute_log_weight).alias("log_weights")
    )
    n_scored = F.sum(dot("counts", is_scored)).cast("long")
    adaptation = exp(try_divide(F.sum(dot("counts", "log_weights")), n_scored))
    return (
        join_skewed(codon_counts, weights, ["organism"])
        .groupBy(*GENE_KEY, "organism")
        .agg(n_scored.alias("n_scored"), adaptation.alias("adaptation"))
    )
