"""Replay captured data as a stream of batches in arrival order."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_seconds


def compute_delivery_cutoffs(capture: DataFrame, num_batches: int) -> list[datetime]:
    """Return arrival-time cutoffs that split captured data into batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = capture.agg(
        percentile_approx(unix_seconds("arrived_at"), quantiles, 100)
    ).first()[0]
    return [
        datetime.fromtimestamp(epoch_seconds, UTC) for epoch_seconds in cutoffs or []
    ]


def replay(
    capture: DataFrame, cutoffs: Sequence[datetime], landing_dir: str
) -> Iterator[DataFrame]:
    """Append captured data to `landing_dir` one batch at a time.

    Yields a streaming DataFrame over that folder after each batch. A row that arrived exactly
    at a cutoff belongs to the later batch.
    """
    reader = capture.sparkSession.readStream.schema(capture.schema)
    for start, end in pairwise([None, *cutoffs, None]):
        batch = capture
        if start:
            batch = batch.filter(col("arrived_at") >= lit(start))
        if end:
            batch = batch.filter(col("arrived_at") < lit(end))
        batch.write.parquet(landing_dir, mode="append")
        yield reader.parquet(landing_dir)
