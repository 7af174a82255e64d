"""Helpers for running vectorized code in Spark tasks on size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Sequence]

# Per-word and per-byte arrays use many times more memory than the source text.
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size below Spark's default. Does not affect results."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It may yield any number of column mappings."""
    limit_arrow_batch_size(df.sparkSession)
    to_table = _make_table_factory(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch. It must return a mapping of column names to values."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to named columns with ``func``. The caller must bound the group size."""
    to_table = _make_table_factory(schema)
    return groups.applyInArrow(lambda table: to_table(func(table)), schema)


def map_cogroups(
    groups: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two cogrouped DataFrames."""
    to_table = _make_table_factory(schema)
    return groups.applyInArrow(lambda left, right: to_table(func(left, right)), schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _make_table_factory(schema: str) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)
