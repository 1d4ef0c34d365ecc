"""Idempotent sinks and their compacted read-back.

Streaming results are written as a changelog of micro-batch updates: batch
``n`` goes to the folder ``<output>/batch_id=n``. Spark replays a batch after
a crash between writing its output and committing its progress, with the
same input; a batch folder that is already complete (it has the ``_SUCCESS``
marker of a finished write) is then left as it is, so the output never holds
a batch twice and nothing is deleted -- exactly-once effect on a plain file
system without transactions. Readers compact the changelog by taking, per
key, the row of the highest batch id (an upsert applied at read time).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators.changelog import latest_per_key

BATCH_COLUMN = "batch_id"


def batch_folder(output_dir: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that ``path`` lies on, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    files, marker = _file_system(spark, f"{folder}/_SUCCESS")
    return files.exists(marker)


def save_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    files, draft = _file_system(spark, f"{path}.draft")
    stream = files.create(draft, True)
    stream.write(text.encode())
    stream.close()
    if not files.rename(draft, _file_system(spark, path)[1]):
        raise OSError(f"cannot write {path}")


def load_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; null if there is none."""
    files, where = _file_system(spark, path)
    if not files.exists(where):
        return None
    stream = files.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """The largest number that is a file name in ``folder``."""
    files, where = _file_system(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(where)] if files.exists(where) else []
    return max((int(name) for name in names if name.lstrip("-").isdigit()), default=None)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made in this run."""
    files, where = _file_system(spark, path)
    files.delete(where, True)


def write_batch(rows: DataFrame, output_dir: str, batch_id: int, stateful: bool = True) -> None:
    """Write one micro-batch's rows unless an earlier attempt already completed it.

    A folder without the marker can only be this job's own interrupted
    attempt at the same batch; it is replaced so no partial files survive.
    A complete batch is still evaluated (into the no-op sink), because the
    state stores of a stateful query commit only when every partition of the
    batch has been processed. Rows of a query without state stores
    (``stateful=False``) are not computed again.
    """
    folder = batch_folder(output_dir, batch_id)
    if is_complete(rows.sparkSession, folder):
        if stateful:
            rows.write.format("noop").mode("overwrite").save()
    else:
        rows.write.mode("overwrite").parquet(folder)


def batch_folder_writer(output_dir: str,
                        transform: Callable[[DataFrame], DataFrame] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch once to ``output_dir/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, output_dir, batch_id)
    return write


def read_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """All update rows written so far, with their ``batch_id``."""
    return spark.read.parquet(output_dir)


def read_latest(spark: SparkSession, output_dir: str, key: str, columns: list[str]) -> DataFrame:
    """The current table behind an update changelog: the last row per key."""
    updates = read_updates(spark, output_dir)
    latest = latest_per_key(updates, key, columns, order=[BATCH_COLUMN])
    return latest.select(key, *[c for c in columns if c != key])


def compact_updates(spark: SparkSession, output_dir: str, key: str, columns: list[str],
                    target_dir: str, drop_deleted: str | None = None) -> DataFrame:
    """Materialise the current table behind an update changelog into a new folder.

    Writes the latest row per key (optionally without rows whose
    ``drop_deleted`` column is null, such as deleted users) to ``target_dir``,
    which must not exist yet, and returns it read back. Readers can then use
    the compact table instead of scanning every batch folder.
    """
    latest = read_latest(spark, output_dir, key, columns)
    if drop_deleted:
        latest = latest.where(latest[drop_deleted].isNotNull())
    latest.write.mode("errorifexists").parquet(target_dir)
    return spark.read.parquet(target_dir)
