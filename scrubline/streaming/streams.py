"""Streaming jobs: cleaned appends, earliest row per key, running counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_arrivals(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files appended to ``path``, as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(
    cleaned: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every arriving (already cleaned) row to a Parquet table at ``sink_path``.

    The file sink records each committed batch in its log, so a restart
    neither loses nor repeats rows; readers of ``sink_path`` see committed
    batches only.
    """
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def _write_batch(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/{BATCH_ID}={batch_id}")

    return write


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start queries whose state lies in RocksDB instead of the executors' heap.

    A query copies the session's settings when it starts, and one that resumes
    keeps the state store its checkpoint was written with.
    """
    earlier = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if earlier is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, earlier)


def start_keep_first(
    stream: DataFrame,
    keys: Sequence[str],
    order: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep, per key, the row with the smallest ``order`` among the rows arrived so far.

    The state store holds one row per key. Each micro-batch writes the keys
    whose kept row it touched to ``log_path/batch_id=N`` (a replay overwrites
    its own folder), so a late, earlier row replaces the one shown before.
    Missing keys form one group. Read the current result with :func:`read_keep_first`.
    """
    others = [c for c in stream.columns if c not in keys and c != order]
    kept = stream.groupBy(*keys).agg(F.min(F.struct(order, *others)).alias("__row"))
    writer = (
        kept.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(log_path))
    )
    with _state_on_disk(stream.sparkSession):
        return _trigger(writer, available_now, interval).start()


def _snapshot_root(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, log_path: str) -> tuple[int, str] | None:
    """``(last batch id included, folder)`` of the newest snapshot, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshot_root(log_path))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((int(name[len("upto=") :]), f"{_snapshot_root(log_path)}/{name}"))
    return max(done) if done else None


def _kept_rows(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """``(keys..., __row)``: the minimum row per key over the newest snapshot and later batches."""
    log = spark.read.parquet(log_path)
    snapshot = _latest_snapshot(spark, log_path)
    if snapshot is not None:
        upto, folder = snapshot
        recent = log.filter(F.col(BATCH_ID) > F.lit(upto)).drop(BATCH_ID)
        log = spark.read.parquet(folder).unionByName(recent)
    else:
        log = log.drop(BATCH_ID)
    return log.groupBy(*keys).agg(F.min("__row").alias("__row"))


def read_keep_first(spark: SparkSession, log_path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current earliest row per key, from the change log of :func:`start_keep_first`.

    The kept row of a key only ever moves to a smaller order, so the latest
    state equals the minimum over every row the log recorded for the key. With
    a snapshot from :func:`compact_keep_first`, only batches after it are read
    (``batch_id`` partitions are pruned).
    """
    expanded = _kept_rows(spark, log_path, keys).select(*keys, "__row.*")
    return expanded.select(*columns)


def compact_keep_first(spark: SparkSession, log_path: str, keys: Sequence[str]) -> str:
    """Write the current kept rows as a snapshot so later reads skip the older log.

    The snapshot goes to a new folder named after the last batch it covers;
    nothing is overwritten or deleted, so a running stream and concurrent
    readers are unaffected. Returns the snapshot folder.
    """
    upto = spark.read.parquet(log_path).agg(F.max(BATCH_ID)).first()[0]
    if upto is None:
        raise ValueError(f"no batches in {log_path}")
    folder = f"{_snapshot_root(log_path)}/upto={int(upto)}"
    batch = F.col(BATCH_ID)
    log = spark.read.parquet(log_path)
    previous = _latest_snapshot(spark, log_path)
    if previous is not None and previous[0] == int(upto):
        return previous[1]
    if previous is None:
        rows = log.filter(batch <= F.lit(int(upto))).drop(BATCH_ID)
    else:
        before, old = previous
        newer = log.filter((batch > F.lit(before)) & (batch <= F.lit(int(upto)))).drop(BATCH_ID)
        rows = spark.read.parquet(old).unionByName(newer)
    rows.groupBy(*keys).agg(F.min("__row").alias("__row")).write.mode("errorifexists").parquet(folder)
    return folder


def start_running_aggregate(
    stream: DataFrame,
    aggs: Sequence[Column],
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep whole-stream aggregates current; every micro-batch writes the updated totals.

    Aggregates are partial (map-side) per micro-batch and merged into a
    one-row state, so the state never grows with the data.
    """
    totals = stream.agg(*aggs)
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(log_path))
    )
    return _trigger(writer, available_now, interval).start()


def read_latest(spark: SparkSession, log_path: str) -> DataFrame:
    """The totals written by the latest micro-batch of :func:`start_running_aggregate`."""
    log = spark.read.parquet(log_path)
    last = log.agg(F.max(BATCH_ID).alias("__last"))
    return log.join(F.broadcast(last), log[BATCH_ID] == last["__last"]).drop(BATCH_ID, "__last")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
