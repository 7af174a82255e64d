"""Queries that ingest order forms from the purchasing mailbox and reconcile claimed orders."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.intake import IntakeLedger
from tallyhouse.operators.mail import bodies, intake
from tallyhouse.operators.mail.attribution import attribute_messages
from tallyhouse.operators.purchasing.checklist import build_checklist
from tallyhouse.operators.purchasing.packs import get_weekly_forms
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.workspace import create_temp_dir


def _read_mail_and_outlets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "mail_messages"), read_table(
        spark, data_dir, "outlets"
    )


def _read_attributed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_messages(*_read_mail_and_outlets(spark, data_dir))


def _run_intake(
    runs: int,
    submission_type: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    ledger = IntakeLedger(
        spark, output_dir or create_temp_dir(spark, "intake"), submission_type
    )
    for _ in range(runs):
        ledger.take_in(*_read_mail_and_outlets(spark, data_dir))
    return ledger.current().drop("subject")


def mail_outlet_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intake week and outlet for each dated message."""
    return _read_attributed_messages(spark, data_dir).select(
        "message_id", "intake_start", "matched_by", "sender_key", "outlet_code"
    )


def weekly_order_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run the idempotent intake ``runs`` times and return each sender's latest order."""
    return _run_intake(runs, intake.ORDER, spark, data_dir, output_dir).drop("found_by")


def amendment_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run the idempotent intake ``runs`` times and return each sender's latest amendment."""
    return _run_intake(runs, intake.AMENDMENT, spark, data_dir, output_dir)


def mail_submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which outlets submitted an order and which senders are unknown, per intake week."""
    messages, outlets = _read_mail_and_outlets(spark, data_dir)
    return intake.get_submission_status(attribute_messages(messages, outlets), outlets)


def mail_keyword_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attachments sent from outlet addresses that match the order keywords."""
    return intake.find_keyword_attachments(_read_attributed_messages(spark, data_dir))


def mail_latest_order_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attachments of each sender's latest order email, per Monday run."""
    return intake.get_latest_order_attachments(*_read_mail_and_outlets(spark, data_dir))


def mail_latest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet sender's latest message per intake week, with the signature removed."""
    return bodies.get_latest_bodies(_read_attributed_messages(spark, data_dir))


def mail_claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each supplier listed in an outlet's email has a form from that outlet."""
    claims = bodies.extract_claims(mail_latest_bodies(spark, data_dir))
    checklist = build_checklist(
        get_weekly_forms(read_table(spark, data_dir, "form_cells")),
        read_table(spark, data_dir, "outlets"),
        read_table(spark, data_dir, "supplier_config"),
    )
    return bodies.reconcile_claims(claims, checklist)
