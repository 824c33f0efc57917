"""Column expressions for log lines of the form ``severity,facility,time,host,tag,message``."""

import calendar
from collections import defaultdict
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    get,
    instr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

from strandwatch.functions.clock import DAY, HOUR, MINUTE, datetime_to_seconds
from strandwatch.functions.general import collection_literal

# Syslog severity names, from 0 (most severe) to 7, and the aliases that hosts use.
SEVERITY_NAMES = ("emerg", "alert", "crit", "err", "warn", "notice", "info", "debug")
SEVERITY_ALIASES = {"panic": 0, "error": 3, "warning": 4}
# The names that existing consumers of the alert topic expect: " err" has a leading space.
COMPAT_SEVERITY_NAMES = (
    "emerg",
    "alert",
    "crit",
    " err",
    "warn",
    "notice",
    "info",
    "debug",
)

CRITICAL = 2
ERROR = 3
WARNING = 4
INFO = 6
DEBUG = 7

# Placeholder for a variable token in a message template.
WILDCARD = "<*>"

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_DAY_PATTERNS_BY_MONTH_LENGTH = {
    28: "0?[1-9]|1[0-9]|2[0-8]",
    29: "0?[1-9]|[12][0-9]",
    30: "0?[1-9]|[12][0-9]|30",
    31: "0?[1-9]|[12][0-9]|3[01]",
}


def _field_patterns(year: int) -> dict[str, str]:
    """Return the regex for each validated field, in line order. Only dates valid in ``year`` match."""
    months_by_length = defaultdict(list)
    for month_number, month in enumerate(MONTHS, 1):
        months_by_length[calendar.monthrange(year, month_number)[1]].append(month)
    date_pattern = "|".join(
        f"(?:{'|'.join(months)})  ?(?:{_DAY_PATTERNS_BY_MONTH_LENGTH[n]})"
        for n, months in months_by_length.items()
    )
    return {
        "severity": "[0-7]",
        "facility": "(?:[01]?[0-9]|2[0-3])",
        "time": f"(?:{date_pattern}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "host": "[^,]++",
    }


def is_well_formed(line: Column, year: int) -> Column:
    return line.rlike(r"\A" + ",".join(_field_patterns(year).values()) + ",[^,]*+,")


def line_error(line: Column, year: int) -> Column:
    """Return null for a well-formed line, otherwise ``empty``, ``fields`` or the first invalid field's name."""
    error = (
        when(line.isNull() | (line == ""), "empty")
        .when(is_well_formed(line, year), None)
        .when(~line.rlike(r"\A(?:[^,]*+,){5}"), "fields")
    )
    prefix_pattern = r"\A"
    for name, pattern in _field_patterns(year).items():
        prefix_pattern += pattern + ","
        error = error.when(~line.rlike(prefix_pattern), name)
    return error


def leading_severity(line: Column) -> Column:
    """Parse the first character as a severity; return null unless it is an ASCII digit from 0 to 7."""
    digit = F.ascii(line) - ord("0")
    return when(digit.between(0, DEBUG), digit)


def severity_name(severity: Column, names: tuple[str, ...] = SEVERITY_NAMES) -> Column:
    return get(collection_literal(names, "array<string>"), severity)


def field(line: Column, position: int) -> Column:
    """Extract one of the first five fields of a well-formed line by 1-based position."""
    return substring_index(substring_index(line, ",", position), ",", -1)


def message(line: Column) -> Column:
    """Extract the text after the fifth comma."""
    return substr(line, length(substring_index(line, ",", 5)) + 2)


def program(tag: Column) -> Column:
    """Extract the part of a tag before its first ``[`` or ``:``."""
    return substring_index(substring_index(tag, "[", 1), ":", 1)


def parse_epoch_seconds(time: Column, year: int) -> Column:
    """Parse a valid time field, such as ``Mar  1 09:15:02``, into epoch seconds."""

    def parse_two_digits(position: int) -> Column:
        return substring(time, position, 2).try_cast("long")

    month_starts = collection_literal(
        [datetime_to_seconds(datetime(year, month, 1)) for month in range(1, 13)],
        "array<bigint>",
    )
    month_index = (instr(lit("".join(MONTHS)), substring(time, 1, 3)) / 3).cast("int")
    day = parse_two_digits(-11)
    hour = parse_two_digits(-8)
    minute = parse_two_digits(-5)
    second = parse_two_digits(-2)
    return (
        get(month_starts, month_index)
        + (day - 1) * DAY
        + hour * HOUR
        + minute * MINUTE
        + second
    )


def mask_numbers(text: Column) -> Column:
    """Replace every space-delimited word that contains an ASCII digit with ``<*>``."""
    # Anchoring at the start of a word keeps matching linear for very long words.
    return regexp_replace(text, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def extract_hostname_candidates(text: Column) -> Column:
    """Extract distinct candidate hostnames: maximal runs of ASCII letters, digits and hyphens."""
    return array_distinct(regexp_extract_all(text, lit("[A-Za-z0-9-]++"), 0))
