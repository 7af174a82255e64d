"""Attribute messages to an intake week and an outlet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_lower
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.purchasing.config import get_outlets_with_code

SENDER_WEEK_KEY = ("intake_start", "sender_key")
# Order by received time; on ties, the message stored last counts as the latest.
RECENCY_ORDER = ("received", "message_id")


def with_matched_outlet_code(
    messages: DataFrame,
    message_col: str,
    outlets: DataFrame,
    outlet_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the code of the last outlet whose ``outlet_col`` matches ``message_col``."""
    codes = (
        get_outlets_with_code(outlets)
        .groupBy(normalize_lower(outlet_col).alias("_sender"))
        .agg(F.max_by("code", "row_id").alias(output_col))
    )
    keyed = messages.withColumn("_sender", normalize_lower(message_col))
    return lookup_join(keyed, codes, ["_sender"]).drop("_sender")


def attribute_messages(messages: DataFrame, outlets: DataFrame) -> DataFrame:
    """Assign dated messages to a week and an outlet, matching on email address, then display name.

    An intake week runs from Friday (``intake_start``) to Thursday. ``sender_key`` is the value
    that matched, and ``matched_by`` is the match type: ``email``, ``name`` or ``none``.
    """
    dated_messages = messages.filter(F.isnotnull("received"))
    matched = with_matched_outlet_code(
        dated_messages, "sender_email", outlets, "email", "by_email"
    )
    matched = with_matched_outlet_code(
        matched, "sender_name", outlets, "name_in_email", "by_name"
    )
    is_email_match = F.isnotnull("by_email")
    is_name_match = F.isnotnull("by_name")
    sender = F.when(is_email_match, F.col("sender_email")).when(
        is_name_match, F.col("sender_name")
    )
    return matched.select(
        *messages.columns,
        F.next_day(F.date_sub(F.col("received").cast("date"), 7), "Fri").alias(
            "intake_start"
        ),
        F.when(is_email_match, "email")
        .when(is_name_match, "name")
        .otherwise("none")
        .alias("matched_by"),
        normalize_lower(sender).alias("sender_key"),
        F.nvl("by_email", "by_name").alias("outlet_code"),
    )


def filter_outlet_messages(attributed: DataFrame) -> DataFrame:
    """Keep only the messages attributed to an outlet."""
    return attributed.filter(F.isnotnull("outlet_code"))
