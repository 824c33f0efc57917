"""Mine templates from log messages, detecting both numeric and non-numeric variables.

Messages are first reduced to their distinct *shapes*: their words, with numbers masked. A word is a
variable if several shapes differ only at that position. These shapes are found by grouping on a
hash of the remaining words, which avoids pairwise comparison. Masking one variable can reveal
another, so the step repeats until convergence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from strandwatch.functions.syslog import WILDCARD, mask_numbers
from strandwatch.operators.logs.entries import RECORD_KEY, deduplicate_records
from strandwatch.operators.scaling import join_skewed
from strandwatch.sources.storage import materialize

# Keep at least this many fixed words per template so that unrelated short messages aren't merged.
MIN_FIXED_WORDS = 2
MAX_PHRASE_WORDS = 8


def _split_words(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _format_template(words: Column) -> Column:
    """Render a template as text, collapsing phrases that occur three or more times in a row, as in stack traces."""
    repeated_phrase = rf"(?<![^ ])((?:[^ ]++ ){{1,{MAX_PHRASE_WORDS - 1}}}?[^ ]++)(?: \1(?![^ ])){{2,}}+"
    return regexp_replace(concat_ws(" ", words), repeated_phrase, "($1)+")


def _find_variable_positions(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return ``template_id, places``: the positions of newly detected variables. ``templates`` must be distinct."""
    words = col("words")
    word_hashes = transform(words, lambda word, position: xxhash64(position, word))
    template_hash = aggregate(
        word_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokens = (
        templates.withColumns(
            {"whole": template_hash, "n_fixed": size(array_remove(words, WILDCARD))}
        )
        .select(
            "template_id", "whole", "n_fixed", posexplode(words).alias("place", "word")
        )
        .withColumn("is_masked", col("word") == WILDCARD)
        .filter(col("is_masked") | (col("n_fixed") > MIN_FIXED_WORDS))
        .withColumn("rest", col("whole").bitwiseXOR(xxhash64("place", "word")))
    )
    variable_positions = (
        tokens.groupBy("rest", "place")
        .agg(count("*").alias("n"), bool_or("is_masked").alias("any_masked"))
        .filter(col("n") >= when(col("any_masked"), 2).otherwise(min_variants))
    )
    new_variables = join_skewed(
        tokens.filter(~col("is_masked")),
        variable_positions,
        ["rest", "place"],
        "left_semi",
    )
    return new_variables.groupBy("template_id").agg(
        collect_list("place").alias("places")
    )


def learn_templates(messages: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return ``shape, template_id, words`` for each distinct ``shape`` in ``messages``."""

    def with_template_id(shapes: DataFrame, words: Column) -> DataFrame:
        return materialize(
            shapes.select("shape", words.alias("words")).withColumn(
                "template_id", xxhash64("words")
            )
        )

    def mask_variable(word: Column, position: Column) -> Column:
        return when(array_contains("places", position), WILDCARD).otherwise(word)

    shapes = with_template_id(
        messages.select("shape").distinct(), _split_words(col("shape"))
    )
    while True:
        variables = materialize(
            _find_variable_positions(
                shapes.select("template_id", "words").distinct(), min_variants
            )
        )
        if variables.isEmpty():
            return shapes
        shapes = with_template_id(
            shapes.join(variables, "template_id", "left"),
            transform("words", mask_variable),
        )


def assign_templates(entries: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return ``*RECORD_KEY, program, template_id, template, parameters`` for every entry.

    ``parameters`` holds the message's words at the template's ``<*>`` positions. Spacing is ignored.
    """
    messages = deduplicate_records(entries, "program", "message").withColumn(
        "shape", mask_numbers(col("message"))
    )
    messages = materialize(messages)
    templates = learn_templates(messages, min_variants).withColumn(
        "template", _format_template(col("words"))
    )
    param_values = zip_with(
        "words",
        _split_words(col("message")),
        lambda token, word: when(token == WILDCARD, word),
    )
    assigned = join_skewed(
        messages, templates.withColumn("template_id", xxhash64("template")), ["shape"]
    )
    parameters = array_compact(param_values).alias("parameters")
    return assigned.select(
        *RECORD_KEY, "program", "template_id", "template", parameters
    )
