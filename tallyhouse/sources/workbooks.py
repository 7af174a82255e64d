"""Read spreadsheet files in parallel into a long-format table of typed cells."""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.text import file_name
from tallyhouse.sources import xlsx
from tallyhouse.sources.workspace import (
    FileInfo,
    copy_file,
    list_files,
    literal_path,
    create_temp_dir,
    qualify_path,
)

# Serialize the parser with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

CELL_SCHEMA = """
    file_path string, saved_at timestamp_ntz, content_id string, sheet_no int, row_no bigint,
    col_no bigint, sheet_name string, is_visible boolean, cell_text string, cell_number double,
    cell_time timestamp_ntz, fill_rgb string, error string
"""
CELL_BATCH_SIZE = 20_000
# Paths that Spark's readers may skip as metadata files or in-progress copies.
HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"


def read_drop_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files recursively, returning relative ``file_path``, ``saved_at`` and ``content``.

    Spark's file source skips empty and hidden files, so these are added from a directory listing.
    """
    prefix_len = len(qualify_path(spark, directory).rstrip("/")) + 1
    files = list_files(spark, directory)
    skipped_files = [
        f
        for f in files
        if not f.size or re.search(HIDDEN_PATH_PATTERN, f.path[prefix_len:])
    ]
    raw_df = spark.read.load(
        literal_path(directory), "binaryFile", recursiveFileLookup=True
    )
    visible_df = _select_file_columns(raw_df.where("length > 0"), prefix_len).where(
        ~F.col("file_path").rlike(HIDDEN_PATH_PATTERN)
    )
    return visible_df.unionByName(
        _select_file_columns(_read_via_temp_copies(spark, skipped_files), prefix_len)
    )


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read one file, even if empty or hidden, with the same schema as :func:`read_drop_folder`."""
    prefix_len = qualify_path(spark, path).rindex("/") + 1
    return _select_file_columns(
        _read_via_temp_copies(spark, list(list_files(spark, path))), prefix_len
    )


def is_workbook() -> Column:
    """Build a predicate on ``file_path`` that matches ``.xlsx`` files, excluding lock files."""
    name = file_name("file_path")
    return name.endswith(".xlsx") & ~name.startswith("~$")


def extract_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per cell with a value or a solid fill, including cells in hidden sheets.

    Lock files and other file types are skipped. An unreadable workbook produces a single row with
    ``error`` set instead of failing the job. ``content_id`` is the file's SHA-256 hash.
    """
    schema = StructType.fromDDL(CELL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    null_cell = (None,) * (len(arrow_schema) - 4)

    def parse_workbook(content: bytes) -> Iterable[tuple]:
        """Validate the whole file before emitting cells; large files are therefore parsed twice."""
        try:
            reader = xlsx.read_cells(content)
            cells = list(islice(reader, CELL_BATCH_SIZE))
            if deque(reader, maxlen=1):
                cells = xlsx.read_cells(content)
        except MemoryError:
            raise
        except Exception as error:
            return [(*null_cell, f"{type(error).__name__}: {error}")]
        return ((*cell, None) for cell in cells)

    def iter_cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *arrow_metadata, content in zip(*batch.columns):
                metadata = [value.as_py() for value in arrow_metadata]
                yield from (
                    (*metadata, *cell) for cell in parse_workbook(content.as_py())
                )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_cell_rows(batches)
        while chunk := list(islice(rows, CELL_BATCH_SIZE)):
            columns = dict(zip(arrow_schema.names, zip(*chunk)))
            yield from pa.table(columns, arrow_schema).to_batches()

    # Repartition because zipped XML costs far more per byte than Spark assumes when sizing tasks.
    return (
        files_df.where(is_workbook())
        .repartition(files_df.sparkSession.sparkContext.defaultParallelism, "file_path")
        .select(
            "file_path",
            "saved_at",
            F.sha2("content", 256).alias("content_id"),
            "content",
        )
        .mapInArrow(parse_batches, schema)
    )


def cell_as_text() -> Column:
    """Format a cell value as a string: numbers as plain decimals, timestamps to the second."""
    number = F.expr("format_number(cell_number, '0.####################')")
    return F.coalesce("cell_text", number, F.col("cell_time").cast("string"))


def unreadable_files(cells_df: DataFrame) -> DataFrame:
    """Return the path and error of each workbook that :func:`extract_cells` failed to parse."""
    return cells_df.where(F.isnotnull("error")).select("file_path", "error")


def _read_via_temp_copies(spark: SparkSession, files: list[FileInfo]) -> DataFrame:
    """Read files in ``binaryFile`` format via temporary copies with names Spark does not skip."""
    temp_dir = create_temp_dir(spark, "files")
    for index, file in enumerate(files):
        if file.size:
            copy_file(spark, file.path, f"{temp_dir}/{index}")
    metadata = {
        "number": pa.array(map(str, range(len(files))), pa.string()),
        "path": pa.array((file.path for file in files), pa.string()),
        "changed_at": pa.array((file.changed_at for file in files), pa.int64()),
    }
    contents_df = spark.read.load(literal_path(temp_dir), "binaryFile").select(
        file_name("path").alias("number"), "content"
    )
    return (
        spark.createDataFrame(pa.table(metadata))
        .join(contents_df, "number", "left")
        .select(
            "path",
            F.timestamp_millis("changed_at").alias("modificationTime"),
            F.nvl("content", F.lit(b"")).alias("content"),
        )
    )


def _select_file_columns(df: DataFrame, prefix_len: int) -> DataFrame:
    return df.select(
        F.substr("path", F.lit(prefix_len + 1)).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("saved_at"),
        "content",
    )
