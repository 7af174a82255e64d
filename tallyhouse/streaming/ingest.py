"""Streaming ingestion of POS records into the lake."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.jobs.lake import LOOK_BACK, Lake


def ingest_into_lake(
    stream: DataFrame,
    lake: Lake,
    backfill: Lake,
    checkpoint: str,
    table_name: str = "pos_lines",
    allowed_lateness: timedelta = LOOK_BACK,
) -> DataStreamWriter:
    """Merge a stream into the lake, routing late-arriving rows to ``backfill``.

    A row is late if its upload time exceeds its event time by more than ``allowed_lateness``.
    No watermark is used, so the result does not depend on micro-batch boundaries, and a fast
    source cannot make a slow source's rows late.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        is_late = (
            F.col("uploaded_at") > F.col("c_date") + allowed_lateness
        ).eqNullSafe(True)
        run_concurrently(
            lake.spark,
            lambda: lake.merge(table_name, batch_df.filter(~is_late)),
            lambda: backfill.merge(table_name, batch_df.filter(is_late)),
        )

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merge_batch
    )
