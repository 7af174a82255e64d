"""Ledgers of the order forms and amendments ingested from the mailbox."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keyed import max_row_per_key
from tallyhouse.operators.mail.attribution import (
    RECENCY_ORDER,
    SENDER_WEEK_KEY,
    attribute_messages,
)
from tallyhouse.operators.mail.intake import ORDER, get_latest_submissions
from tallyhouse.rules import MAIL_RULES, MailRules
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import stage

log = logging.getLogger(__name__)

LEDGER_KEY = ("attachment_name", "sender_key", "subject", "received")
LEDGER_SCHEMA = """
    intake_start date, sender_key string, outlet_code string, message_id bigint,
    received timestamp_ntz, subject string, found_by string, attachment_name string,
    content_id string, saved_name string
"""


class IntakeCounts(NamedTuple):
    """Counts of attachments ingested in a run and of those skipped as already ingested."""

    picked: int
    skipped: int


@dataclass(frozen=True)
class IntakeLedger:
    """Ledger for one ``submission`` type (order or amendment), stored under ``root``."""

    spark: SparkSession
    root: str
    submission: str = ORDER
    rules: MailRules = MAIL_RULES

    @property
    def table(self) -> ParquetTable:
        """Table of all ingested submissions, including those superseded by newer messages."""
        path = f"{self.root}/{self.submission}_ledger"
        return ParquetTable(
            self.spark, path, LEDGER_SCHEMA, ("intake_start",), ("sender_key",)
        )

    def current(self) -> DataFrame:
        """Return the latest submission per intake week and sender."""
        return max_row_per_key(self.table.read(), SENDER_WEEK_KEY, RECENCY_ORDER)

    def take_in(self, messages: DataFrame, outlets: DataFrame) -> IntakeCounts:
        """Append each sender's latest submission unless it is already in the ledger.

        The latest is selected before checking the ledger, so a rerun never ingests an older one.
        """
        attributed_df = attribute_messages(messages, outlets)
        latest_df = stage(
            get_latest_submissions(attributed_df, self.submission, self.rules)
        )
        new_df = self.table.not_stored(latest_df, LEDGER_KEY)
        new_count = new_df.count()
        if new_count:
            self.table.append(new_df)
        counts = IntakeCounts(new_count, latest_df.count() - new_count)
        log.info("%s intake: %d picked, %d skipped", self.submission, *counts)
        return counts
