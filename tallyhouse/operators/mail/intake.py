"""Extract order forms and amendments from email messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of, explode_cases, first_match
from tallyhouse.functions.dates import start_of_week, week_number
from tallyhouse.functions.text import (
    contains_any,
    file_ending,
    normalize_lower,
    null_to_empty,
)
from tallyhouse.operators.keyed import (
    max_row_per_key,
    min_row_per_key,
    lookup_join,
    cross_join_weeks,
)
from tallyhouse.operators.mail.attribution import (
    RECENCY_ORDER,
    SENDER_WEEK_KEY,
    filter_outlet_messages,
    with_matched_outlet_code,
)
from tallyhouse.operators.purchasing.config import get_outlets_with_code
from tallyhouse.operators.purchasing.outlets import UNKNOWN
from tallyhouse.operators.substrings import find_substrings
from tallyhouse.rules import MAIL_RULES, MailRules

ORDER, AMENDMENT = "order", "amendment"
FILE_NAME_LABELS = {ORDER: "WeeklyOrder", AMENDMENT: "Amendment"}


def _intake_week_number() -> Column:
    return week_number(F.date_add("intake_start", 6))


def _first_spreadsheet(is_amendment: bool, rules: MailRules) -> Column:
    """Return the first attached spreadsheet of the requested kind.

    Its name must contain an amendment keyword if ``is_amendment`` is true, and must not otherwise.
    """

    def is_match(attachment: Column) -> Column:
        name = F.lower(attachment["name"])
        is_spreadsheet = any_of(name.endswith(ext) for ext in rules.spreadsheet_endings)
        return is_spreadsheet & (
            contains_any(name, rules.amendment_keywords) == is_amendment
        )

    return F.get(F.filter("attachments", is_match), 0)


def _is_amendment_subject(rules: MailRules) -> Column:
    return contains_any(F.lower(null_to_empty("subject")), rules.amendment_keywords)


def extract_submissions(
    attributed: DataFrame, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Extract the ``order`` and ``amendment`` from each outlet message, which may contain both.

    A spreadsheet is an amendment if its name contains an amendment keyword or, when no spreadsheet
    name does, if the subject contains one. ``found_by`` records which rule matched.
    """
    plain_file = F.col("plain")
    amendment_file = F.col("named")
    is_amendment_subject = _is_amendment_subject(rules)
    found_by = F.when(amendment_file.isNotNull(), "name").otherwise("subject")
    cases = [
        (ORDER, F.when(~is_amendment_subject, plain_file), None),
        (
            AMENDMENT,
            F.nvl(amendment_file, F.when(is_amendment_subject, plain_file)),
            found_by,
        ),
    ]
    message_cols = (
        *SENDER_WEEK_KEY,
        "outlet_code",
        "message_id",
        "received",
        "subject",
    )
    return (
        filter_outlet_messages(attributed)
        .withColumns(
            {
                "plain": _first_spreadsheet(False, rules),
                "named": _first_spreadsheet(True, rules),
            }
        )
        .select(
            *message_cols,
            explode_cases(["submission", "attachment", "found_by"], cases),
        )
        .filter(F.isnotnull("attachment"))
        .select(
            *message_cols,
            "submission",
            "found_by",
            F.col("attachment.name").alias("attachment_name"),
            "attachment.content_id",
        )
    )


def get_latest_submissions(
    attributed: DataFrame, submission_type: str, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Return the latest order or amendment per sender and intake week, with its output filename."""
    submissions = extract_submissions(attributed, rules).filter(
        F.col("submission") == submission_type
    )
    saved_name = F.concat(
        "outlet_code",
        F.lit(f"_{FILE_NAME_LABELS[submission_type]}_"),
        _intake_week_number(),
        F.lit(".xlsx"),
    )
    latest = max_row_per_key(
        submissions.drop("submission"), SENDER_WEEK_KEY, RECENCY_ORDER
    )
    return latest.withColumn("saved_name", saved_name)


def get_submission_status(
    attributed: DataFrame, outlets: DataFrame, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Return each outlet's status per intake week: ``submitted``, ``no_form`` or ``silent``.

    Unmatched senders are included as ``unknown_sender``. ``picked`` and ``skipped`` count the
    outlet's senders with and without an order form.
    """
    is_outlet = F.col("is_outlet")
    group_keys = ["intake_start", "is_outlet", "sender"]
    has_form = _first_spreadsheet(False, rules).isNotNull() & ~_is_amendment_subject(
        rules
    )
    sender_stats = attributed.groupBy(
        *SENDER_WEEK_KEY,
        F.isnotnull("outlet_code").alias("is_outlet"),
        F.nvl("outlet_code", null_to_empty(normalize_lower("sender_email"))).alias(
            "sender"
        ),
    ).agg(F.count("*").alias("messages"), F.bool_or(has_form).alias("has_form"))
    expected_outlets = get_outlets_with_code(outlets).select(
        F.lit(True).alias("is_outlet"),
        F.col("code").alias("sender"),
        F.lit(0).alias("messages"),
    )
    status = first_match(
        [
            (~is_outlet, "unknown_sender"),
            (F.col("picked") > 0, "submitted"),
            (F.col("message_count") > 0, "no_form"),
        ],
        "silent",
    )
    return (
        cross_join_weeks(expected_outlets, attributed, "intake_start")
        .unionByName(sender_stats, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("messages").alias("message_count"),
            F.count_if(is_outlet & F.col("has_form")).alias("picked"),
            F.count_if(is_outlet & ~F.col("has_form")).alias("skipped"),
        )
        .select(
            *group_keys, status.alias("status"), "message_count", "picked", "skipped"
        )
    )


def _explode_attachments(messages: DataFrame, *columns: str) -> DataFrame:
    exploded_names = F.posexplode("attachments.name").alias(
        "position", "attachment_name"
    )
    return (
        messages.select(*columns, exploded_names)
        .filter(F.isnotnull("attachment_name"))
        .withColumn("attachment_pos", F.col("position") + 1)
    )


def find_keyword_attachments(
    attributed: DataFrame, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Return attachments from outlet addresses with an order keyword in the name or subject."""
    email_matches = attributed.filter(F.col("matched_by") == "email")
    has_order_keyword = any_of(
        contains_any(F.lower(column), rules.order_keywords)
        for column in ("subject", "attachment_name")
    )
    saved_name = F.concat(
        "outlet_code",
        F.lit("_WeeklyOrder-Week"),
        _intake_week_number(),
        file_ending("attachment_name"),
    )
    return (
        _explode_attachments(
            email_matches, "message_id", "intake_start", "outlet_code", "subject"
        )
        .filter(has_order_keyword)
        .select(
            "message_id",
            "attachment_pos",
            "intake_start",
            "outlet_code",
            "attachment_name",
            saved_name.alias("saved_name"),
        )
    )


def get_latest_order_attachments(
    messages: DataFrame, outlets: DataFrame, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Return all attachments of each sender's latest order email for each Monday run.

    A run covers the preceding Saturday through the following Sunday, so weekend emails fall into
    two runs. Outlets are matched by email address, or by their full name within the display name.
    """
    is_order = contains_any(F.lower("subject"), rules.order_subject_keywords)
    orders = messages.filter(is_order & F.isnotnull("received")).withColumn(
        "text", normalize_lower("sender_name")
    )
    matched = with_matched_outlet_code(
        orders, "sender_email", outlets, "email", "by_email"
    )
    matched = lookup_join(matched, _match_outlets_by_name(orders, outlets), ["text"])
    received_date = F.col("received").cast("date")
    run_weeks = F.array_distinct(
        F.array(
            start_of_week(received_date), start_of_week(F.date_add(received_date, 2))
        )
    )
    named_sender = F.when(F.isnull("by_email"), F.col("by_name"))
    run_messages = matched.select(
        F.explode(run_weeks).alias("run_week"),
        named_sender.alias("named_sender"),
        F.when(named_sender.isNull(), normalize_lower("sender_email")).alias("address"),
        F.coalesce("by_email", "by_name", F.lit(UNKNOWN)).alias("outlet_code"),
        *RECENCY_ORDER,
        "attachments",
    )
    latest = max_row_per_key(
        run_messages, ["run_week", "named_sender", "address"], RECENCY_ORDER
    )
    saved_name = F.concat(
        "outlet_code",
        F.lit("_weekly_order_week"),
        week_number("run_week"),
        F.lit("_"),
        "attachment_name",
    )
    return _explode_attachments(latest, "run_week", "message_id", "outlet_code").select(
        "run_week",
        "message_id",
        "attachment_pos",
        "outlet_code",
        saved_name.alias("saved_name"),
    )


def _match_outlets_by_name(texts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Map each ``text`` to the first listed outlet whose full name it contains, as ``by_name``."""
    outlet_names = get_outlets_with_code(outlets).select(
        normalize_lower("full_name").alias("needle"), "row_id", "code"
    )
    unique_names = min_row_per_key(outlet_names, ["needle"], ["row_id"])
    return (
        lookup_join(find_substrings(texts, unique_names), unique_names, ["needle"])
        .groupBy("text")
        .agg(F.min_by("code", "row_id").alias("by_name"))
    )
