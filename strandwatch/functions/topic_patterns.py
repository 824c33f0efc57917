"""Topic patterns: Java regular expressions that must match the full topic name, ignoring ASCII case."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, try_reflect


def try_match(pattern: Column, topic: Column) -> Column:
    """Return whether a per-row pattern matches the topic, or null if the pattern is invalid."""
    regex = concat(lit("(?i)"), pattern)
    return (
        try_reflect(lit("java.util.regex.Pattern"), lit("matches"), regex, topic)
        == "true"
    )


class TopicPattern:
    """A validated topic pattern, compiled on the JVM because Python's regex dialect differs from Java's."""

    def __init__(self, spark: SparkSession, pattern: str):
        self._engine = spark.sparkContext._jvm.java.util.regex.Pattern
        self.regex = f"(?i){pattern}"
        if not (self._compiles(pattern) and self._compiles(self.regex)):
            raise ValueError(
                f"topic pattern {pattern!r} is not a valid regular expression"
            )
        # A pattern may end inside a \Q quotation or a comment, which would swallow the closing anchor.
        candidates = (
            rf"(?i)\A(?:{pattern}{terminator})\z"
            for terminator in ("", "\\E", "\n", "\\E\n")
        )
        self._anchored = next(filter(self._compiles, candidates))

    def _compiles(self, regex: str) -> bool:
        try:
            self._engine.compile(regex)
        except IllegalArgumentException:
            return False
        return True

    def matches(self, topic: Column) -> Column:
        return topic.rlike(self._anchored)

    def matches_name(self, topic: str) -> bool:
        return self._engine.matches(self.regex, topic)
