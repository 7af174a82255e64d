"""Hadoop file system utilities and temporary storage shared across the cluster."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    changed_at: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory under the checkpoint directory, deleted on application exit."""
    temp_dir = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def list_entry_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """List a directory's entry names on any Hadoop file system; empty if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    entries = fs.listStatus(path) if fs.exists(path) else ()
    return (entry.getPath().getName() for entry in entries)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_files(spark: SparkSession, location: str) -> Iterator[FileInfo]:
    """Recursively list the files at ``location``, including those that Spark's readers skip."""
    fs, path = _get_fs_and_path(spark, location)
    pending_dirs = [path]
    while pending_dirs:
        for entry in fs.listStatus(pending_dirs.pop()):
            path = entry.getPath()
            if entry.isDirectory():
                pending_dirs.append(path)
            else:
                yield FileInfo(
                    path.toString(), entry.getLen(), entry.getModificationTime()
                )


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, even if empty, without opening it."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, even if it is corrupt. The target must not already exist."""
    fs, path = _get_fs_and_path(spark, source)
    if fs.getUri().getScheme() == "file":
        # Use the raw file system because LocalFileSystem fails on a checksum mismatch.
        fs = fs.getLocal(fs.getConf()).getRaw()
    delete_source = overwrite = False
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        fs,
        path,
        *_get_fs_and_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, as Spark reports it in file listings."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet for reuse and return the staged copy.

    Staging survives executor loss, truncates lineage and gives Spark accurate size statistics.
    """
    return _materialize(rows, f"{create_temp_dir(rows.sparkSession, 'stage')}/rows")


@contextmanager
def passing_stage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped :func:`stage` whose files are deleted on block exit, not application exit."""
    staging_dir = create_temp_dir(spark, "stage")
    try:
        yield lambda rows: _materialize(rows, f"{staging_dir}/{uuid.uuid4().hex}")
    finally:
        fs, path = _get_fs_and_path(spark, staging_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
