"""Column expressions for FASTA lines."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substring,
    translate,
    when,
)

FRAMES = (1, 2, 3)
FRAME_COLUMNS = ("rf1", "rf2", "rf3")


def is_header(line: Column) -> Column:
    return line.startswith(">")


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def record_name(header: Column) -> Column:
    """Extract the text between ``>`` and the first space or tab."""
    return regexp_extract(header, r"\A>([^ \t]*)", 1)


def remove_chars(text: Column, chars: str) -> Column:
    """Remove a few characters. Chained ``replace`` calls are several times faster than ``translate`` or a regex."""
    return reduce(replace, map(lit, chars), text)


def remove_whitespace(line: Column) -> Column:
    return remove_chars(line, " \t")


def reverse_complement(bases: Column) -> Column:
    """Return the reverse complement. Characters other than uppercase A, C, G and T are only reversed."""
    return translate(reverse(bases), "ACGT", "TGCA")


def to_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase. Unlike ``upper``, this leaves non-ASCII characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def count_letters(text: Column, letters: str) -> Column:
    """Count the occurrences of a small set of ASCII letters in ``text``."""
    return octet_length(text) - octet_length(remove_chars(text, letters))


def count_lower_case(text: Column) -> Column:
    """Count the lowercase ASCII letters in ``text``."""
    return octet_length(text) - octet_length(regexp_replace(text, "[a-z]++", ""))


def frame_at(position: Column) -> Column:
    """Return the reading frame of the triplet starting at a 1-based position."""
    return ((position - 1) % 3 + 1).cast("int")


def pieces(text: Column, width: int, overlap: int = 0) -> Column:
    """Split text into chunks of ``width`` characters, each extended by the next ``overlap`` characters.

    Spark finds a character position by scanning from the start of the string, so repeated substring calls
    on an unwrapped chromosome would take quadratic time. This uses a single pass.
    """
    pattern = f"(?s)(?=(.{{1,{width + overlap}}}+)).{{1,{width}}}+"
    chunks = regexp_extract_all(text, lit(pattern), 1)
    return when(octet_length(text) <= width, array(text)).otherwise(chunks)


def ascii_slice(text: Column, position: Column, length: Column | int) -> Column:
    """Return a substring of ASCII text, located by byte offset in constant time."""
    return substring(text.cast("binary"), position, length).cast("string")


def sum_frame_counts() -> Column:
    """Sum the ``rf1``, ``rf2`` and ``rf3`` columns."""
    return col("rf1") + col("rf2") + col("rf3")
