"""Remove near-duplicate lines across a corpus. No step runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    arrays_zip,
    bit_count,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    exp,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    is_valid_utf8,
    least,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from strandwatch.llm.banding import (
    TILE_KEY,
    leader_rank,
    build_neighbourhoods,
    build_candidate_tiles,
    with_anchors,
)
from strandwatch.llm.sieves import apply_bloom_filter, with_bloom_filter_match
from strandwatch.llm.steps import (
    Materializer,
    wrap_rows_in_struct,
    force_repartition,
    document_key,
    scratch_tables,
    settings,
    get_shuffle_partitions,
    materialize,
)
from strandwatch.llm.union_find import union_find
from strandwatch.operators.scaling import join_skewed

ROWS_PER_BAND = 4
# Shingle hash layout, from the high bits: row within the band (2 bits), hashing round, random value.
ROW_SHIFT, TURN_SHIFT = 62, 48
DRAWS_PER_MINIMUM = 3
BITMAP_SIDE = 8
BITMAP_BITS = 64 * BITMAP_SIDE**2
# Bitmaps are stored as arrays. When a line is compared with many others, one column per word is faster to read.
PACKED_WORDS = tuple(f"bitmap[{i}]" for i in range(BITMAP_SIDE**2))
WORD_COLUMNS = tuple(f"bits_{i}" for i in range(BITMAP_SIDE**2))
# A line is repetitive if it sets less than this fraction of the bits expected if all its shingles were distinct.
REPETITIVE_FILL_RATIO = 0.85
# By default, only partial aggregates use the fast hash map, which holds 2^16 groups. A task has ten groups per line.
FAST_AGGREGATE_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}
# The JVM does not JIT-compile methods above this size, and Spark generates such methods for wide rows.
HUGE_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# The fast hash map is also limited to one memory page, so signatures are computed in more, smaller tasks.
SIGNATURE_SPLIT, SIGNATURE_TASK_SIZE = 2, "4m"
# By default, a task that collects more than 128 lists falls back to sort-based aggregation.
OBJECT_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**17)
}
# collect_list buffers can't spill, so limit each task to about a million keys.
KEY_TASK_BYTES = str(8 * 2**20)
LEAST_SLOTS = 2**11
KEYS_PER_SLOT = 2**18
LONG_LIST = 2**9
# Hashes, bitmaps and distinct lines have high cardinality, so Parquet would build a dictionary only to discard it.
NO_DICTIONARY_ENCODING_CONF = {"parquet.enable.dictionary": "false"}
# Searching a line for another line's shingles is quadratic. Above this length, comparing shingle sets is faster.
MAX_SEARCH_LENGTH = 2048
BLOCK_CHARS, LEAST_WEIGHT = 2**16, 512


def _has_word(line: Column) -> Column:
    return length(btrim(line, lit(" \t\x0b\x0c\r")).cast("binary")) > 0


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return ``document, line_no, line, node`` for each non-blank line. Identical lines share a node id."""
    keyed = documents.select(document_key(), "text")
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    is_non_blank = (F.ascii("line") > 0x20) | _has_word(col("line"))
    return lines.filter(is_non_blank).withColumn("node", xxhash64("line"))


def _compute_lsh_buckets(lines: DataFrame, width: int, bands: int) -> DataFrame:
    """Return ``node, copies`` and one LSH bucket column per band (null if the band is empty) for each distinct line.

    A single hash assigns a shingle to one of the signature's MinHash bins, so the cost per character is independent
    of the number of bands. Short lines take several hashing rounds to fill the bins (Dahlgaard, Knudsen and Thorup,
    2017), and a bin that stays empty takes a value from the same band. Shingles exist only inside generated code,
    because the aggregation over them reuses the partitioning of the distinct lines.
    """
    distinct_lines = lines.groupBy("node").agg(
        first("line").alias("line"), count("*").alias("copies")
    )
    # Fixed-width code units allow slicing a shingle by offset, without scanning from the start of the line.
    encoded = distinct_lines.select(
        "node", "copies", encode("line", "UTF-16BE").alias("units")
    )
    n_shingles = greatest(shiftright(length("units"), 1) - (width - 1), lit(1))
    n_rounds = ceil(DRAWS_PER_MINIMUM * bands * ROWS_PER_BAND / n_shingles)
    hashed = (
        encoded.withColumn("turn", explode(sequence(lit(1), n_rounds)))
        .withColumn("at", explode(sequence(lit(1), 2 * n_shingles, lit(2))))
        .withColumn("hash", xxhash64("turn", substring("units", col("at"), 2 * width)))
    )
    band = shiftright(col("hash").bitwiseAND(0xFFFF) * bands, 16)
    row_and_value = col("hash").bitwiseAND(-(1 << ROW_SHIFT) | (1 << TURN_SHIFT) - 1)
    # Pack the copy count into the band key, because every grouping key is hashed and compared for every shingle.
    samples = hashed.select(
        "node",
        shiftleft("copies", 16).bitwiseOR(band).alias("band"),
        row_and_value.bitwiseOR(shiftleft("turn", TURN_SHIFT)).alias("draw"),
    )
    minhashes = [
        F.min(col("draw").bitwiseXOR((row - 2) << ROW_SHIFT))
        for row in range(ROWS_PER_BAND)
    ]
    buckets = samples.groupBy("node", "band").agg(xxhash64(*minhashes).alias("bucket"))
    bucket_cols = (
        expr(f"max(if((band & 65535) = {i}, bucket, NULL)) AS bucket_{i}")
        for i in range(bands)
    )
    return buckets.groupBy("node", shiftright("band", 16).alias("copies")).agg(
        *bucket_cols
    )


def _word_spans(line: Column, width: int) -> Column:
    """Split a line into spans, each a word plus the following characters that its shingles cover."""
    span_pattern = lit(f"(?s)(?=([^\n][^ \n]*+.{{{width - 1}}})).[^ \n]*+")
    return regexp_extract_all(concat(line, lit("\n" * (width - 1))), span_pattern)


def _shingles(spans: Column, width: int) -> Column:
    return regexp_extract_all(array_join(spans, "\n"), lit(f"(?d)(?=({'.' * width}))."))


def _shingle_set(line: Column, width: int) -> Column:
    """Return the distinct shingles of a line. Word spans are deduplicated first, so each is shingled only once."""
    shingles = array_distinct(
        _shingles(array_distinct(_word_spans(line, width)), width)
    )
    return when(length(line) < width, array(line)).otherwise(shingles)


def _with_bitmaps(lines: DataFrame, width: int) -> DataFrame:
    """Add a ``bitmap`` column in which each of a line's ``n_runs`` shingles sets one bit.

    ``n_least`` and ``n_most`` bound the number of distinct shingles. Repetitive lines get an exact count,
    since their length would be too loose a bound to prune any pair.
    """
    lines = force_repartition(lines, "node").withColumn(
        "n_runs", greatest(length("line") - (width - 1), lit(1)).cast("long")
    )
    hashes = (
        lines.select("node", encode("line", "UTF-32").alias("points"))
        .withColumn(
            "at",
            expr(
                f"explode(sequence(1, greatest(length(points) - {4 * (width - 1)}, 1), 4))"
            ),
        )
        .select(
            "node", xxhash64(substring("points", col("at"), 4 * width)).alias("hash")
        )
    )
    # The bitmap is a square matrix of 64-bit words. Group by matrix row first, so each shingle updates few aggregates.
    bits = hashes.selectExpr(
        "node",
        f"hash & {BITMAP_SIDE - 1} AS down",
        f"shiftleft(1L, int(hash >> 8 & {BITMAP_SIDE - 1})) AS across",
        "shiftleft(1L, int(hash >>> 58)) AS bit",
    )
    # Select the word with a bitmask, since branching on a hash causes branch mispredictions.
    words = [
        expr(f"bit_or(bit & (across << {63 - i} >> 63))") for i in range(BITMAP_SIDE)
    ]
    bitmap_rows = bits.groupBy("node", "down").agg(
        array(*words).alias("words"), sum(map(bit_count, words)).alias("n")
    )
    words_by_row = map_from_entries(collect_list(struct("down", "words"))).alias("rows")
    bitmaps = bitmap_rows.groupBy("node").agg(words_by_row, F.sum("n").alias("n_bits"))
    zero_row = array_repeat(lit(0), BITMAP_SIDE)
    bitmap = concat(
        *(coalesce(col("rows")[row], zero_row) for row in range(BITMAP_SIDE))
    )
    lines = lines.join(
        bitmaps.select("node", bitmap.alias("bitmap"), "n_bits").hint("merge"), "node"
    )
    is_repetitive = col("n_bits") < REPETITIVE_FILL_RATIO * BITMAP_BITS * (
        1 - exp(-col("n_runs") / BITMAP_BITS)
    )
    lines = lines.withColumn(
        "n_distinct", when(is_repetitive, size(_shingle_set(col("line"), width)))
    )
    bounds = {
        "n_least": coalesce("n_distinct", "n_bits"),
        "n_most": coalesce("n_distinct", "n_runs"),
    }
    return lines.withColumns(bounds).drop("n_bits", "n_distinct")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return get(transform(array(value), body), 0)


def _exclusive_elements(arrays: Column) -> Column:
    """Return the set differences ``[a - b, b - a]`` for a pair of arrays ``[a, b]``."""
    return _let(
        arrays,
        lambda pair: array(
            array_except(pair[0], pair[1]), array_except(pair[1], pair[0])
        ),
    )


def _max_count_satisfying(
    limit: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest count up to ``limit`` that satisfies ``predicate``, or 0 if none does.

    The predicate must be monotonic: if it holds for a count, it must hold for all smaller counts.
    """

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    return aggregate(sequence(length(F.bin(limit)) - 1, lit(0)), lit(0), try_set_bit)


def _trim_common_affixes(width: int) -> Column:
    """Return lines ``a`` and ``b`` with their common leading and trailing shingles removed."""
    a, b = col("a.line"), col("b.line")
    limit = least("a.n_runs", "b.n_runs")
    n_prefix = _max_count_satisfying(
        limit, lambda n: b.startswith(substring(a, 1, n + (width - 1)))
    )
    n_suffix = _max_count_satisfying(
        limit, lambda n: b.endswith(substr(a, col("a.n_runs") - n + 1))
    )

    def trim_line(side: str, lengths: Column) -> Column:
        n_shingles = greatest(col(f"{side}.n_runs") - lengths[0] - lengths[1], lit(0))
        return substring(f"{side}.line", lengths[0] + 1, n_shingles + (width - 1))

    return _let(
        array(n_prefix, n_suffix),
        lambda lengths: array(trim_line("a", lengths), trim_line("b", lengths)),
    )


def _is_similar_by_word_diff(width: int, scaled_threshold: int, whole: int) -> Column:
    """Check if ``a`` and ``b`` reach similarity ``scaled_threshold / whole``; null if the word diff is inconclusive.

    A shingle exclusive to one line lies in what remains after trimming the common prefix and suffix, and starts
    in a word span exclusive to that trimmed line. The trimmed lengths therefore bound the set difference. The
    lengths and then the shingles of those spans tighten the bound, and searching the other line for these
    shingles makes it exact.
    """
    lines = col("a.line"), col("b.line")

    def meets_threshold(only_in_a: Column, only_in_b: Column, size_a: Column) -> Column:
        return only_in_a.cast("long") * whole + only_in_b.cast(
            "long"
        ) * scaled_threshold <= size_a * (whole - scaled_threshold)

    def is_guaranteed_match(count_exclusive: Callable[[int], Column]) -> Column:
        return meets_threshold(count_exclusive(0), count_exclusive(1), col("a.n_least"))

    def check_counts(n_exclusive: Column) -> Column:
        size_a = size(_shingle_set(lines[0], width)).cast("long")
        may_match = meets_threshold(n_exclusive[0], n_exclusive[1], col("a.n_most"))
        return is_guaranteed_match(lambda side: n_exclusive[side]) | (
            may_match & meets_threshold(n_exclusive[0], n_exclusive[1], size_a)
        )

    def check_shingles(shingle_diffs: Column) -> Column:
        def count_unmatched(side: int) -> Column:
            return size(
                F.filter(
                    shingle_diffs[side],
                    lambda shingle: ~lines[1 - side].contains(shingle),
                )
            )

        is_short = greatest("a.n_runs", "b.n_runs") <= MAX_SEARCH_LENGTH
        is_searchable = is_short & is_valid_utf8(lines[0]) & is_valid_utf8(lines[1])
        exact_result = _let(array(count_unmatched(0), count_unmatched(1)), check_counts)
        return when(
            is_guaranteed_match(lambda side: size(shingle_diffs[side])), True
        ).when(is_searchable, exact_result)

    def check_spans(span_diffs: Column) -> Column:
        within_bound = is_guaranteed_match(
            lambda side: length(array_join(span_diffs[side], ""))
            - size(span_diffs[side]) * (width - 1)
        )
        shingles = transform(span_diffs, lambda spans: _shingles(spans, width))
        return when(within_bound, True).otherwise(
            _let(_exclusive_elements(shingles), check_shingles)
        )

    def check_trimmed_lines(trimmed_lines: Column) -> Column:
        within_bound = is_guaranteed_match(
            lambda side: length(trimmed_lines[side]) - (width - 1)
        )
        spans = transform(trimmed_lines, lambda trimmed: _word_spans(trimmed, width))
        return when(within_bound, True).otherwise(
            _let(_exclusive_elements(spans), check_spans)
        )

    return when(
        least("a.n_runs", "b.n_runs") > 1,
        _let(_trim_common_affixes(width), check_trimmed_lines),
    )


def _is_dissimilar_by_hashes(width: int, scaled_threshold: int, whole: int) -> Column:
    """Check if the shingle union of ``a`` and ``b`` is too large for a match. Hash collisions only undercount it."""

    def hash_shingles(side: str) -> Column:
        # A sequence with an explicit step would prevent Spark from evaluating this predicate inside the join.
        offsets = sequence(lit(0), col(f"{side}.n_runs").cast("int") - 1)
        return _let(
            encode(f"{side}.line", "UTF-32"),
            lambda encoded: transform(
                offsets, lambda i: xxhash64(substring(encoded, i * 4 + 1, 4 * width))
            ),
        )

    union_size = size(array_union(hash_shingles("a"), hash_shingles("b")))
    return (
        union_size.cast("long") * (whole + scaled_threshold)
        > (col("a.n_most") + col("b.n_most")) * whole
    )


def _is_similar(
    width: int, threshold: float, bitmap_words: Sequence[str] = PACKED_WORDS
) -> Column:
    """Check if the exact Jaccard similarity of lines ``a`` and ``b`` reaches the threshold, rounded to six decimals.

    Each bit that differs between two bitmaps implies a shingle exclusive to one line (Sandes et al., 2017).
    This prunes most pairs, with no false negatives, before their shingles are generated. Pairs that may have
    passed only because their bitmaps are saturated are rechecked on full hashes. Most remaining pairs are
    resolved by a word diff, and only the rest need a full shingle set comparison.
    """
    scaled_threshold = round(threshold * 10**6)
    scale = 10**6
    # Doubles represent these counts exactly and are added without overflow checks.
    scaled_distance = expr(
        " + ".join(f"double(bit_count(a.{word} ^ b.{word}))" for word in bitmap_words)
    ) * (scale + scaled_threshold)
    max_distance = (col("a.n_most") + col("b.n_most")) * (scale - scaled_threshold)
    needs_hash_check = scaled_distance > max_distance * exp(
        -greatest("a.n_most", "b.n_most") / BITMAP_BITS
    )

    def compare_sets(sets: Column) -> Column:
        size_a, size_b = (size(sets[side]).cast("long") for side in (0, 1))
        only_in_a = size(array_except(sets[0], sets[1])).cast("long")
        return (
            only_in_a * (scale + scaled_threshold)
            <= size_a * scale - size_b * scaled_threshold
        )

    full_comparison = _let(
        array(*(_shingle_set(col(f"{side}.line"), width) for side in "ab")),
        compare_sets,
    )
    is_pruned = (scaled_distance > max_distance) | (
        needs_hash_check & _is_dissimilar_by_hashes(width, scaled_threshold, scale)
    )
    return when(
        ~is_pruned,
        coalesce(
            _is_similar_by_word_diff(width, scaled_threshold, scale), full_comparison
        ),
    )


def _links_to_leaders(candidates: DataFrame, is_similar: Column) -> DataFrame:
    followers = candidates.withColumn(
        "leader", explode(array_remove("leaders", col("node")))
    )
    leaders = candidates.filter(
        array_contains("leaders", col("node"))
    ).withColumnRenamed("node", "leader")
    links = (
        followers.alias("a")
        .join(leaders.alias("b").hint("merge"), "leader")
        .filter(is_similar)
    )
    return links.select("node", col("leader").alias("anchor"), "b.rank")


def _links_among_followers(
    anchored: DataFrame, is_similar: Column, materializer: Materializer
) -> DataFrame:
    followers = anchored.withColumn("weight", greatest("n_runs", lit(LEAST_WEIGHT)))
    followers = followers.withColumn(
        "leader", explode(array_remove("leaders", col("node")))
    )
    bitmap_cols = {
        name: expr(f"coalesce(get(bitmap, {i}), 0L)")
        for i, name in enumerate(WORD_COLUMNS)
    }
    join_sides = zip(build_candidate_tiles(followers, BLOCK_CHARS, materializer), "ab")
    a, b = (
        force_repartition(side, *TILE_KEY).withColumns(bitmap_cols).alias(name)
        for side, name in join_sides
    )
    is_new_pair = expr(
        "a.anchor != b.anchor AND (NOT b.is_open OR a.node < b.node)"
        " AND array_min(array_intersect(a.leaders, b.leaders)) = a.leader"
    )
    links = a.join(b.hint("merge"), list(TILE_KEY)).filter(
        when(is_new_pair, is_similar)
    )
    with settings(anchored.sparkSession, HUGE_METHOD_LIMIT_CONF):
        return materializer(
            links.select(col("a.anchor").alias("node"), "b.anchor").distinct()
        )


def _find_duplicate_keys(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Return, in column ``key``, the 64-bit hashes that occur more than once across all columns.

    ``n_keys`` is the approximate total number of hashes. Nulls count as 0.

    Shuffling or grouping a row costs far more than its key alone, so each task sorts its keys in one array
    and splits it into one list per slot (a range of values). Long lists are reduced to at most two copies
    of each key before the shuffle, so a hot key can't skew its slot.
    """
    slot_bits = max(LEAST_SLOTS, n_keys // KEYS_PER_SLOT).bit_length() - 1

    def find_slot_offset(slot: Column) -> Column:
        return _max_count_satisfying(
            size("keys"),
            lambda n: shiftright(get("keys", n - 1), 64 - slot_bits) < slot,
        )

    def cap_duplicates(keys: Column) -> Column:
        return F.filter(keys, lambda value, i: ~value.eqNullSafe(get(keys, i + 2)))

    partition_keys = df.select(
        array(*map(zeroifnull, df.columns)).alias("keys"),
        spark_partition_id().alias("task"),
    )
    partition_keys = partition_keys.groupBy("task").agg(
        sort_array(flatten(collect_list("keys"))).alias("keys")
    )
    half_slots = lit(1 << slot_bits - 1)
    slot_bounds = partition_keys.withColumn(
        "bounds", transform(sequence(-half_slots, half_slots), find_slot_offset)
    )
    slot_bounds = slot_bounds.withColumn(
        "slot", explode(sequence(lit(1), size("bounds") - 1))
    )
    start = get("bounds", col("slot") - 1)
    end = get("bounds", col("slot"))
    slices = slot_bounds.select(
        "slot", F.slice("keys", start + 1, end - start).alias("keys")
    )
    capped_keys = when(
        size("keys") > LONG_LIST, _let(sort_array("keys"), cap_duplicates)
    ).otherwise(col("keys"))
    slots = slices.groupBy("slot").agg(
        sort_array(flatten(collect_list(capped_keys))).alias("keys")
    )
    # Avoid a lambda here so that Spark sorts and compares the keys in generated code.
    shifted_keys = (F.slice("keys", start, size("keys")) for start in (2, 3))
    keys = slots.select(
        inline(arrays_zip("keys", *shifted_keys)).alias(key, "next", "after_next")
    )
    return keys.filter(
        (col(key) == col("next")) & ~col(key).eqNullSafe(col("after_next"))
    ).select(key)


def _find_bucket_members(
    signatures: DataFrame, materializer: Materializer
) -> DataFrame:
    """Group lines that share an LSH bucket using `build_neighbourhoods`.

    Nearly all buckets contain a single line, and for those only the bucket key is shuffled.
    """
    bucket_cols = signatures.drop("node", "copies").columns
    bucket = explode(array(*bucket_cols)).alias("bucket")
    buckets = signatures.select("node", "copies", bucket).filter(
        col("bucket").isNotNull()
    )
    n_keys = signatures.count() * len(bucket_cols)
    small_task_conf = {
        "spark.sql.files.maxPartitionBytes": KEY_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": KEY_TASK_BYTES,
        "spark.sql.shuffle.partitions": str(
            max(get_shuffle_partitions(signatures), n_keys >> 20)
        ),
    }
    with settings(signatures.sparkSession, small_task_conf):
        shared_buckets = materializer(
            _find_duplicate_keys(signatures.select(*bucket_cols), "bucket", n_keys)
        )
    rank = leader_rank(col("node"), col("copies"))
    return materializer(
        build_neighbourhoods(
            materializer(
                apply_bloom_filter(buckets, shared_buckets, "bucket").select(
                    "node", rank, "bucket"
                )
            )
        )
    )


def _compute_signatures(
    lines: DataFrame, width: int, bands: int, materializer: Materializer
) -> DataFrame:
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            SIGNATURE_SPLIT * get_shuffle_partitions(lines)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SIGNATURE_TASK_SIZE,
        "parquet.block.size": KEY_TASK_BYTES,
    }
    with settings(lines.sparkSession, FAST_AGGREGATE_CONF | small_task_conf):
        return materializer(_compute_lsh_buckets(lines, width, bands))


def _find_candidate_lines(
    lines: DataFrame, exact_duplicates: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``node, place, line`` for every occurrence of an exact duplicate or a bucket member.

    The result may include Bloom filter false positives. ``line`` is always populated for bucket members.
    """
    occurrences = apply_bloom_filter(
        lines, exact_duplicates.union(members.select("node")), "node"
    )
    return with_bloom_filter_match(occurrences, members, "node", "is_member").select(
        "node",
        struct("document", "line_no").alias("place"),
        when(col("is_member"), col("line")).alias("line"),
    )


def _group_duplicate_lines(
    occurrences: DataFrame,
    exact_duplicates: DataFrame,
    members: DataFrame,
    width: int,
    threshold: float,
    materializer: Materializer,
) -> DataFrame:
    """Return ``node, group`` for lines that are exact duplicates or are connected by verified links."""
    texts = (
        occurrences.filter(col("line").isNotNull())
        .groupBy("node")
        .agg(first("line").alias("line"))
    )
    candidates = materializer(texts.join(members, "node"))
    with settings(occurrences.sparkSession, FAST_AGGREGATE_CONF):
        candidates = materializer(_with_bitmaps(candidates, width))
    leader_links = materializer(
        _links_to_leaders(candidates, _is_similar(width, threshold))
    )
    followers = candidates.filter(size(array_remove("leaders", col("node"))) > 0)
    anchored = materializer(with_anchors(followers, leader_links))
    follower_links = _links_among_followers(
        anchored, _is_similar(width, threshold, WORD_COLUMNS), materializer
    )
    roots = union_find(
        leader_links.select("node", "anchor").union(follower_links), materializer
    )

    components = roots.select(explode(array("node", "root")).alias("node"), "root")
    return materializer(
        components.union(exact_duplicates.select("node", "node"))
        .groupBy("node")
        .agg(F.min("root").alias("group"))
    )


def _find_lines_to_remove(
    occurrences: DataFrame, groups: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``document, surplus``, where ``surplus`` lists the line numbers that are not first in their group."""
    grouped = materializer(
        join_skewed(occurrences, groups.hint("shuffle_hash"), ["node"]).drop("node")
    )
    first_occurrences = grouped.groupBy("group").agg(F.min("place").alias("first"))
    duplicates = join_skewed(grouped, first_occurrences, ["group"]).filter(
        "place != first"
    )
    return duplicates.groupBy("place.document").agg(
        collect_set("place.line_no").alias("surplus")
    )


def remove_similar_lines(
    documents: DataFrame, threshold: float = 0.8, width: int = 8, bands: int = 10
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text``, adding ``n_lines`` (before removal) and ``n_removed``.

    Lines are split on ``\\n``. Two lines are linked if their sets of ``width``-character shingles have a Jaccard
    similarity of at least ``threshold``; a line shorter than ``width`` is a single shingle. In each connected
    component, only the first line by ``doc_id`` and position is kept. Every link is verified on the actual
    shingles. Ten bands recall 99% of pairs at similarity 0.8 and 99.99% at 0.9; a line that repeats a few
    characters many times may fail to match a much shorter one. Exact duplicates are detected by a 64-bit hash.

    Blank lines are always kept, and a null text stays null with zero lines. Rows with the same id and text are
    treated as one document and get the same result. Null ids sort first, and ties on id are broken by a hash of
    the text. Other columns pass through, except that existing ``n_lines`` and ``n_removed`` are overwritten.
    """
    lines = _explode_lines(documents)
    with scratch_tables(documents.sparkSession) as materializer, settings(
        documents.sparkSession, NO_DICTIONARY_ENCODING_CONF | OBJECT_HASH_AGGREGATE_CONF
    ):
        signatures = _compute_signatures(lines, width, bands, materializer)
        exact_duplicates = materializer(
            signatures.filter(col("copies") > 1).select("node")
        )
        members = _find_bucket_members(signatures, materializer)
        occurrences = materializer(
            _find_candidate_lines(lines, exact_duplicates, members)
        )
        groups = _group_duplicate_lines(
            occurrences, exact_duplicates, members, width, threshold, materializer
        )
        lines_to_remove = materialize(
            _find_lines_to_remove(occurrences.drop("line"), groups, materializer)
        )

    rows = wrap_rows_in_struct(documents).join(
        lines_to_remove.hint("shuffle_hash"), "document", "left"
    )
    rows = rows.select(
        "row", "surplus", explode(array(split("row.text", "\n"))).alias("lines")
    )
    retained_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), "surplus"
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    row = (
        col("row")
        .withField(
            "text",
            when(col("surplus").isNull(), col("row.text")).otherwise(deduplicated_text),
        )
        .withField("n_lines", zeroifnull(array_size("lines")).cast("long"))
        .withField("n_removed", zeroifnull(array_size("surplus")).cast("long"))
    )
    return rows.select(row.alias("row")).select("row.*")
