"""Streaming upserts of each outlet's latest order and amendment from incoming mail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.keyed import max_row_per_key
from tallyhouse.operators.mail.attribution import RECENCY_ORDER, attribute_messages
from tallyhouse.operators.mail.intake import extract_submissions
from tallyhouse.rules import MAIL_RULES, MailRules
from tallyhouse.sources.tables import ParquetTable

SUBMISSION_KEY = ("intake_start", "outlet_code", "submission")
SUBMISSION_SCHEMA = """
    intake_start date, outlet_code string, submission string, message_id bigint,
    received timestamp_ntz, attachment_name string, content_id string
"""


def current_submissions(spark: SparkSession, root: str) -> ParquetTable:
    """Return the table under ``root`` of the latest submission per intake week, outlet and type."""
    path = f"{root}/current_submissions"
    return ParquetTable(
        spark, path, SUBMISSION_SCHEMA, ("intake_start",), ("outlet_code",)
    )


def track_submissions(
    messages: DataFrame,
    outlets: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    rules: MailRules = MAIL_RULES,
) -> DataStreamWriter:
    """Upsert a stream of messages into :func:`current_submissions`.

    A message ingested late is assigned to the week in which it was received, and never overwrites
    a newer message. The streaming checkpoint replaces the intake ledger.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = extract_submissions(attribute_messages(batch_df, outlets), rules)
        existing_df = table.read(table.partitions_of(incoming_df))
        candidates_df = existing_df.unionByName(
            incoming_df.select(*existing_df.columns)
        )
        table.replace_partitions(
            max_row_per_key(candidates_df, SUBMISSION_KEY, RECENCY_ORDER)
        )

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        upsert_batch
    )
