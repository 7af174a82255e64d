"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.inputs import table_path
from tallyhouse.sources.schemas import DATE_COLUMNS, INPUT_SCHEMAS

NOON = datetime(2025, 1, 2, 12)


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: pa.Schema) -> pa.Table:
    rows = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with a DDL schema or a named input table's. Omitted columns are null."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def write_tables(folder: Path, tables: Mapping[str, list[Mapping | tuple]]) -> str:
    """Write all input tables using the sample data's schemas. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        schema = pq.read_schema(
            table_path(f"{os.environ['TEST_DATA_DIR']}/sf0.001", name)
        )
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def make_pos_row(**overrides: object) -> dict:
    """Build a POS line, tender or cancellation. All rows share one receipt by default."""
    receipt = {
        "source_database": "alpha",
        "store_name": "Quay",
        "sales_no": "1",
        "c_date": NOON,
    }
    return {**receipt, "uploaded_at": overrides.get("c_date") or NOON, **overrides}


def create_sales_views(
    spark: SparkSession,
    lines: Sequence,
    tenders: Sequence = (),
    cancellations: Sequence = (),
    items: Sequence = (),
) -> Tills:
    """Create sales views from raw rows."""
    tables = dict(zip(DATE_COLUMNS, (lines, tenders, cancellations, items)))
    return Tills.from_raw(lambda name: create_df(spark, name, tables[name]))


def mail(
    message_id: int,
    file_name: str,
    received: datetime = NOON,
    sender: str = "north@shop.example",
) -> tuple:
    """Build a synthetic message with one attachment whose content ID is its file name."""
    return (
        message_id,
        sender,
        None,
        "Forms",
        "",
        received,
        [{"name": file_name, "content_id": file_name}],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    rows = (
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. The plan is final once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, **values: object) -> Iterator[None]:
    """Temporarily override ``spark.sql`` settings. Underscores in keyword names map to dots."""
    overrides = {
        f"spark.sql.{key.replace('_', '.')}": value for key, value in values.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def list_parquet_files(folder: Path | str) -> set[str]:
    """List Parquet files recursively. Spark's names are unique, so equal sets mean no rewrite."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def unreadable(folder: Path | str, names: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any job that reads them fails."""
    original_contents = {
        Path(folder, name): Path(folder, name).read_bytes() for name in names
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"damage made up for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB, returning (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        connection.execute(f"CREATE TABLE result AS {sql}")
        columns = [
            column[:2] for column in connection.sql("DESCRIBE result").fetchall()
        ]
        return columns, connection.sql("FROM result").fetchall()


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    type_mapping = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    return type_mapping.get(sql_type, sql_type.lower())


def assert_equals_sql(
    result_df: DataFrame, data_dir: str, sql: str, min_rows: int = 0
) -> None:
    """Assert that schema and rows match the query's, ignoring row order and float rounding."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.dtypes == [
        (name, _to_spark_type(sql_type)) for name, sql_type in columns
    ]
    actual = [tuple(row.values()) for row in result_df.toArrow().to_pylist()]

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8)
        return left == right

    for spark_row, sql_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_match, spark_row, sql_row)
        ), f"Spark gave {spark_row}, SQL gave {sql_row}"
    assert len(actual) == len(expected) >= min_rows
