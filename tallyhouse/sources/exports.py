"""Report exports for end users and downstream tools."""

from typing import Literal

from pyspark.sql import DataFrame

from tallyhouse.sources.workspace import list_entry_names, literal_path

FileFormat = Literal["csv", "parquet"]

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace and newlines.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export(
    rows: DataFrame, folder: str, name: str, file_format: FileFormat = "csv"
) -> DataFrame:
    """Write a report to ``folder/name``, overwriting any previous export, and read it back.

    Large reports span multiple files, with sort order preserved in file name order. CSV does not
    distinguish empty strings from nulls. Raises ``FileExistsError`` if the target contains
    anything other than a previous export.
    """
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"Unknown file format {file_format!r}; choose csv or parquet")
    path = f"{folder}/{name}"
    options = CSV_OPTIONS if file_format == "csv" else {}
    for entry in list_entry_names(rows.sparkSession, path):
        if not entry.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{path} holds {entry}, which is not part of an earlier export"
            )
    rows.write.save(path, file_format, mode="overwrite", **options)
    return rows.sparkSession.read.load(
        literal_path(path), file_format, rows.schema, **options
    )
