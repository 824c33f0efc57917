"""Failure propagation analysis. An alert links to another host when its message mentions that hostname."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lag,
    last,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from strandwatch.functions.clock import from_seconds
from strandwatch.functions.general import floor_div
from strandwatch.functions.syslog import extract_hostname_candidates
from strandwatch.operators.graphs import connected_components, page_rank
from strandwatch.operators.logs.entries import deduplicate_records
from strandwatch.operators.scaling import join_skewed
from strandwatch.sources.storage import materialize


def _explode_host_mentions(alerts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Explode each alert into one row per ``mentioned`` host in ``hosts``, excluding self-mentions."""
    candidates = alerts.withColumn(
        "mentioned", explode(extract_hostname_candidates(col("message")))
    )
    cross_host_candidates = candidates.filter(col("mentioned") != col("host"))
    return join_skewed(
        cross_host_candidates, hosts.toDF("mentioned"), ["mentioned"], "left_semi"
    )


def failure_source_rank(
    alerts: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank over the graph of host mentions and return ``host, n_mentions, score``."""
    hosts = materialize(alerts.select("host").distinct())
    mentions = deduplicate_records(
        _explode_host_mentions(alerts, hosts), "host", "mentioned"
    )
    edges = materialize(
        mentions.groupBy("host", "mentioned").count().toDF("source", "target", "weight")
    )
    mention_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("n")
    )
    ranked = page_rank(hosts, edges, n_iterations, damping).join(
        mention_counts, "node", "left"
    )
    return ranked.select(
        col("node").alias("host"), zeroifnull("n").alias("n_mentions"), "score"
    )


def alert_cascades(alerts: DataFrame, max_gap: int = 120) -> DataFrame:
    """Find alert cascades that span multiple hosts and identify the originating host of each.

    Alerts on the same host are linked if they are at most ``max_gap`` seconds apart. An alert is also
    linked to a mentioned host's alerts from the preceding ``max_gap`` seconds. To avoid enumerating
    alert pairs, alerts are aggregated into buckets of ``max_gap`` seconds, each host's buckets are
    sessionized into episodes, and only episodes are linked.
    """
    bucketed_alerts = alerts.withColumn("slot", floor_div("second", max_gap))
    host_window = Window.partitionBy("host").orderBy("slot")
    is_same_episode = col("first") - lag("last").over(host_window) <= max_gap
    buckets = materialize(
        deduplicate_records(bucketed_alerts, "host", "slot", "second", "severity")
        .groupBy("host", "slot")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("n_alerts"),
            F.min("severity").alias("worst_severity"),
        )
        .withColumn("continues", is_same_episode)
        .withColumn(
            "opens",
            when(col("continues"), None).otherwise(monotonically_increasing_id()),
        )
        .withColumn("episode", last("opens", ignorenulls=True).over(host_window))
        .drop("continues", "opens")
    )

    # A mention can only match the mentioned host's alerts in the same or the previous time bucket.
    targets = buckets.select(
        col("host").alias("mentioned"),
        col("slot").alias("reached"),
        "first",
        "last",
        "episode",
    )
    is_in_range = (col("first") <= col("last_mention")) & (
        col("last") >= col("first_mention") - max_gap
    )
    edges = (
        _explode_host_mentions(
            bucketed_alerts, materialize(buckets.select("host").distinct())
        )
        .groupBy("host", "slot", "mentioned")
        .agg(
            F.min("second").alias("first_mention"),
            F.max("second").alias("last_mention"),
        )
        .join(
            buckets.select("host", "slot", col("episode").alias("a")), ["host", "slot"]
        )
        .withColumn("reached", explode(array(col("slot") - 1, "slot")))
        .join(targets, ["mentioned", "reached"])
        .filter(is_in_range)
        .select("a", col("episode").alias("b"))
    )
    return (
        buckets.join(
            connected_components(edges).withColumnRenamed("node", "episode"), "episode"
        )
        .groupBy("component")
        .agg(
            F.min(struct("first", "host"))["host"].alias("first_host"),
            from_seconds(F.min("first")).alias("first_ts"),
            from_seconds(F.max("last")).alias("last_ts"),
            F.sum("n_alerts").alias("n_alerts"),
            count_distinct("host").alias("n_hosts"),
            F.min("worst_severity").alias("worst_severity"),
        )
        .drop("component")
    )
