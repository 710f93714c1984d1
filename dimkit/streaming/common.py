"""Shared pieces of the streaming jobs.

Streams read landed Parquet files with the declared schema.  Jobs that must
write each row once use ``foreachBatch`` with an idempotent step (an anti join
against the stored table on the row's key), so a micro-batch that is replayed
after a restart changes nothing; the checkpoint records which files were read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimkit.sources.schemas import TABLES


def landed_stream(spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream what lands in ``landing_dir`` as ``<name>*.parquet``, single files and folders of part files alike.

    A micro-batch takes all that has landed, or ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{name}*.parquet")


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Apply ``step`` to every micro-batch; with ``available_now`` the query
    processes what has landed and stops, otherwise it keeps running."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = run_batches(stream, step, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
