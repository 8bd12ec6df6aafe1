"""Replay a stored table through a streaming job in successive batches to backfill its state."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from stocktide.streaming.live_table import LiveTable

_QUANTILE_ACCURACY = 100


def replay(
    df: DataFrame, arrival: Column, job: LiveTable, num_batches: int = 3
) -> DataFrame:
    """Replay all rows through a new job in `arrival` order and return its result. `arrival` must not be null.

    Each batch is appended as files to the job's `inbox` folder, and the job resumes from its checkpoint to process it.
    """
    input_dir = f"{job.folder}/inbox"
    cutoff_filters = [
        lit(False),
        *(
            arrival <= boundary
            for boundary in _compute_batch_boundaries(df, arrival, num_batches)
        ),
        lit(True),
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        df.filter(current_filter & ~previous_filter).write.mode("append").parquet(
            input_dir
        )
        job.start(
            df.sparkSession.readStream.schema(df.schema).parquet(input_dir)
        ).awaitTermination()
    return job.read()


def _compute_batch_boundaries(
    df: DataFrame, arrival: Column, num_batches: int
) -> list[Column]:
    """Return the `arrival` values that split the rows into batches of roughly equal size.

    The values are collected as strings to avoid time zone conversion.
    """
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    [upper_bounds] = df.select(
        percentile_approx(arrival, percentiles, _QUANTILE_ACCURACY).cast(
            "array<string>"
        )
    ).first()
    arrival_type = df.select(arrival).schema[0].dataType
    return [lit(bound).cast(arrival_type) for bound in (upper_bounds or [])[:-1]]
