"""The corrected amino-acid report, updated incrementally as sequence files arrive."""

from pyspark.sql import DataFrame

from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.operators.sequences.frames import (
    count_frames_wide,
    count_triplets,
    translate_codons,
    drop_headers,
)
from strandwatch.operators.sequences.tallies import sum_frames
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.streaming.runs import LiveTable, StreamRun


def maintain_amino_acid_totals(
    lines: DataFrame, codon_table: DataFrame, run: StreamRun
) -> LiveTable:
    """Count the amino acids in each micro-batch of lines and add them to the stored running totals."""
    totals = KeyedTable(
        run.path("totals"),
        "amino_acid string, rf1 bigint, rf2 bigint, rf3 bigint",
        ["amino_acid"],
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        counts = count_frames_wide(
            translate_codons(count_triplets(repartition_if_needed(batch)), codon_table)
        )
        previous_totals = totals.read(batch.sparkSession, before=batch_id)
        totals.replace(
            counts.unionByName(previous_totals)
            .groupBy("amino_acid")
            .agg(*sum_frames()),
            batch_id,
        )

    return LiveTable(
        run.for_each_batch(drop_headers(lines).select("line"), update_totals), totals
    )
