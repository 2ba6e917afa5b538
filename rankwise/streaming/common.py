"""Building blocks shared by the streaming jobs.

* Sources are file streams over a landing folder: every Parquet file whose name matches
  ``<table>*.parquet`` is one arrival. The schema is taken from the files already there.
* Sinks are idempotent: a micro-batch writes into a folder named after its batch id with
  ``overwrite``, so a batch replayed after a failure replaces its own output instead of
  adding to it. Progress and operator state live in the query's checkpoint folder, so a
  restarted query resumes where it stopped and reloaded rows are not counted twice.
* Results that are recomputed per batch are written as versions ``v=<batch id>``; the
  reader takes the newest one.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankwise.session import scratch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Keeping a total of the stored rows would look up every key a second time before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``<landing>/<table>*.parquet``; each match is a file or a folder of part files."""
    arrivals = f"{landing.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(arrivals).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(arrivals)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root/batch=<id>`` (replays overwrite)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (up to and including batch ``upto``)."""
    try:
        df = spark.read.schema(f"{schema}, batch BIGINT").parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if upto is not None:
        df = df.filter(F.col("batch") <= upto)
    return df.drop("batch")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a full result version under ``root/v=<id>`` (replays overwrite)."""
    root = root.rstrip("/")
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    df.sparkSession.range(1).coalesce(1).write.mode("overwrite").parquet(f"{root}-versions/v={batch_id}")  # also for an empty result


def latest_version(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest result version (strictly older than ``before`` when given), or an empty table."""
    root = root.rstrip("/")
    try:
        versions = spark.read.schema("id BIGINT, v BIGINT").parquet(f"{root}-versions")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        versions = versions.filter(F.col("v") < before)
    newest = versions.agg(F.max("v")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={newest}")


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own settings are put back.

    The default store keeps every key that a stream has seen on the executors' heap, which long streams outgrow."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def scratch_locations(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh (output folder, checkpoint folder) pair in the session's scratch space."""
    root = scratch_path(spark, label)
    return f"{root}/out", f"{root}/checkpoint"
