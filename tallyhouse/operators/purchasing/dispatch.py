"""Build the manifest of supplier order emails. This module does not send email."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import min_row_per_key, lookup_join, cross_join_weeks
from tallyhouse.operators.purchasing import config
from tallyhouse.operators.purchasing.checklist import SUPPLIER_WEEK_KEY
from tallyhouse.operators.substrings import find_substrings
from tallyhouse.rules import MAIL_RULES, MailRules

PACK_KEY = ("week_start", "pack_name")


def find_best_packs(packs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the best-matching pack for each week and supplier.

    The pack name must contain the supplier name, ignoring case, spaces, parentheses, dots and
    underscores. Exact prefix matches rank first, then shorter names. One pack may match several
    suppliers.
    """
    packs = (
        packs.select(*PACK_KEY)
        .distinct()
        .withColumn("text", _normalize_name("pack_name"))
    )
    suppliers = suppliers.withColumn("needle", _normalize_name("supplier")).filter(
        F.col("needle") != ""
    )
    matches = lookup_join(
        find_substrings(packs, suppliers), suppliers, ["needle"]
    ).join(packs, "text")
    order_by = [
        ~F.startswith("pack_name", "supplier"),
        F.length("pack_name"),
        "pack_name",
    ]
    return min_row_per_key(
        matches.select(*SUPPLIER_WEEK_KEY, "pack_name"), SUPPLIER_WEEK_KEY, order_by
    )


def _normalize_name(col_name: str) -> Column:
    return F.translate(F.lower(col_name), " ()._", "")


def match_packs(packs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Reconcile packs with suppliers for each week.

    Suppliers get the status ``matched`` or ``no_file``; unmatched packs get ``unmatched_file``.
    """
    best_packs = find_best_packs(packs, suppliers)
    status = F.when(F.isnull("pack_name"), "no_file").otherwise("matched")
    supplier_packs = cross_join_weeks(suppliers, packs, "week_start").join(
        best_packs, list(SUPPLIER_WEEK_KEY), "left"
    )
    unmatched_packs = (
        packs.select(*PACK_KEY).distinct().join(best_packs, list(PACK_KEY), "left_anti")
    )
    return supplier_packs.withColumn("status", status).unionByName(
        unmatched_packs.withColumn("status", F.lit("unmatched_file")),
        allowMissingColumns=True,
    )


def build_recipient_lists(
    contacts: DataFrame, rules: MailRules = MAIL_RULES
) -> DataFrame:
    """Build each supplier's ``to_list`` and ``cc_list``, preserving the order in the settings.

    Mandatory CC addresses are appended last. CC addresses are deduplicated case-insensitively.
    """

    def collect_addresses(kind: str) -> Column:
        is_recipient = (F.col("kind") == kind) & F.isnotnull("address")
        entries = F.collect_list(F.when(is_recipient, F.struct("row_id", "address")))
        return F.sort_array(entries)["address"]

    to_row_id = F.when(F.col("kind") == "TO", F.col("row_id"))
    deduplicated = min_row_per_key(
        contacts.withColumn("entry", to_row_id),
        ["supplier", "kind", "email", "entry"],
        ["row_id"],
    )
    missing_mandatory_cc = F.filter(
        F.lit(list(rules.mandatory_cc)).cast("array<string>"),
        lambda address: ~F.exists(
            "cc_list", lambda cc: F.lower(cc) == F.lower(address)
        ),
    )
    return (
        deduplicated.groupBy("supplier")
        .agg(
            collect_addresses("TO").alias("to_list"),
            collect_addresses("CC").alias("cc_list"),
        )
        .withColumn("cc_list", F.concat("cc_list", missing_mandatory_cc))
    )


def dispatch_manifest(
    packs: DataFrame,
    settings: DataFrame,
    template_name: str = "weekly",
    rules: MailRules = MAIL_RULES,
) -> DataFrame:
    """Build one email per week and supplier with a pack: recipients, subject, body, attachment."""
    template = config.get_mail_templates(settings).filter(
        F.col("template") == template_name
    )
    emails = lookup_join(
        find_best_packs(packs, config.get_supplier_names(settings)),
        build_recipient_lists(config.get_supplier_contacts(settings), rules),
        ["supplier"],
    ).withColumn("wording", template.select(F.struct("subject", "body")).scalar())
    return emails.select(
        *SUPPLIER_WEEK_KEY,
        F.col("pack_name").alias("attachment"),
        "to_list",
        "cc_list",
        _render_template(F.nvl("wording.subject", F.lit("{month_week}"))).alias(
            "subject"
        ),
        _render_template(F.nvl("wording.body", F.lit(""))).alias("body"),
        (F.size("to_list") > 0).alias("is_ready"),
    )


def _render_template(text: Column) -> Column:
    month = F.date_format("week_start", "MMMM")
    week_of_month = F.ceil(F.dayofmonth("week_start") / 7).cast("string")
    # Substitute the supplier last so braces in its name are never treated as a placeholder.
    placeholders = {
        "{Month}": month,
        "{week_no}": week_of_month,
        "{month_week}": F.concat(month, F.lit(" - Week "), week_of_month),
        "{Supplier}": F.col("supplier"),
    }
    for placeholder, value in placeholders.items():
        text = F.replace(text, F.lit(placeholder), value)
    return text
