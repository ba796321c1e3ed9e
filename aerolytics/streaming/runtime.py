"""Stream sources, changelog sinks and checkpoint locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics import __version__
from aerolytics.schemas import SCHEMAS
from aerolytics.session import job_dir, path_tag

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream with its declared schema.

    The table may be one Parquet file (``name.parquet``) or a folder of them; new files
    dropped into the folder are picked up by later runs.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_dirs(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """``(checkpoint, output)`` folders of a streaming job over ``data_dir``.

    The folders carry the library version: a changed query never resumes from state
    written by an earlier version of itself.
    """
    base = job_dir(spark, "streams", f"v{__version__}", path_tag(data_dir), job)
    return base + "/checkpoint", base + "/output"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    RocksDB state lives off-heap and spills to local disk, so large deduplication or
    aggregation state does not pressure executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_changelog(updates: DataFrame, checkpoint: str, output: str) -> None:
    """Run an update-mode aggregation, appending each micro-batch's changed rows.

    Every batch lands in its own ``batch_id=N`` folder, written with overwrite, so a
    batch replayed after a failure replaces its own earlier attempt: the sink is
    idempotent and the whole run is exactly-once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# A changelog is folded into a snapshot once this many batches follow the last one.
SNAPSHOT_EVERY = 50


def _child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (a listing, no data is read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def _numbered(names: list[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def _complete_snapshots(spark: SparkSession, output: str) -> list[int]:
    """Batch numbers of the snapshots whose write finished (Spark's ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    done = []
    for upto in _numbered(_child_dirs(spark, f"{output}/snapshots"), "upto="):
        p = jvm.org.apache.hadoop.fs.Path(f"{output}/snapshots/upto={upto}/_SUCCESS")
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            done.append(upto)
    return done


def latest_per_key(spark: SparkSession, output: str, keys: Sequence[str],
                   values: Sequence[str], schema: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The current result of a changelog: the newest row of each key.

    The newest complete snapshot holds each key's row as of some batch, with that
    batch's number; only the batches after it are read (a partition filter on
    ``batch_id``), so the read does not grow with the life of the stream. When at least
    ``snapshot_every`` batches follow the last snapshot, the current result is written
    as a new snapshot in a folder of its own. An interrupted snapshot lacks Spark's
    ``_SUCCESS`` marker and is never read; nothing is deleted or overwritten.
    """
    path = f"{output}/changes"
    batches = _numbered(_child_dirs(spark, path), "batch_id=")
    if not batches:
        return spark.createDataFrame([], schema)
    snapshots = _complete_snapshots(spark, output)
    upto = snapshots[-1] if snapshots else -1
    full = f"{schema}, batch_id bigint"
    rows = spark.read.schema(full).parquet(path).where(F.col("batch_id") > upto)
    if snapshots:
        rows = spark.read.schema(full).parquet(f"{output}/snapshots/upto={upto}").unionByName(rows)
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))
              .select(*keys, *[F.col(f"v.{v}").alias(v) for v in values], "batch_id"))
    newer = [b for b in batches if b > upto]
    target = f"{output}/snapshots/upto={batches[-1]}"
    if len(newer) >= snapshot_every and not _is_dir(spark, target):
        latest.write.parquet(target)
        latest = spark.read.schema(full).parquet(target)
    return latest.select(*keys, *values)


def run_append(rows: DataFrame, checkpoint: str, output: str) -> None:
    """Run an append-mode query into a Parquet file sink (exactly-once by its log)."""
    query = (rows.writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint)
             .format("parquet")
             .option("path", output)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
