"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_of(column: Column | str = "text") -> Column:
    """Normalise a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def doc_id() -> Column:
    """Cast the ``doc_id`` column from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the normalised ``doc_id`` and ``text`` columns."""
    return docs.select(doc_id(), text_of().alias("text"))


def document_key(text_hash: Column | None = None) -> Column:
    """Build the composite key ``doc``, which identifies documents even with duplicate or null ids.

    The key is never null and sorts by id, nulls last. Rows with the same id and text share a key.
    """
    text_hash = F.xxhash64("text") if text_hash is None else text_hash
    is_null_id = F.isnull("doc_id").alias("unnamed")
    return F.struct(is_null_id, doc_id(), text_hash.alias("text_hash")).alias("doc")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Key documents by ``doc``, nesting their columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Deterministically keep one row per key in the output of :func:`key_by_document`.

    Spark also applies the window limit before the shuffle, so heavy duplication causes no skew.
    """
    row_hash = F.xxhash64(F.col("row").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy(row_hash))
    return keyed_df.withColumn("place", row_number).filter("place = 1").drop("place")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
