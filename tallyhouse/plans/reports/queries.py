"""Sales detail and derived reports, using the report definition of net sales."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.jobs.campaigns import CampaignStore
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.sales import (
    campaigns,
    filters,
    periods,
)
from tallyhouse.operators.sales.bundle import DisplayOptions, ReportBundle
from tallyhouse.operators.sales.cleaning import RECEIPT_KEY, STORE_DAY_KEY
from tallyhouse.operators.sales.detail import (
    compute_receipt_totals,
    round_detail,
    with_payment_methods,
)
from tallyhouse.operators.sales.filters import SalesFilter
from tallyhouse.operators.sales.periods import OUTLET_KEY, PERIOD_KEY, PERIOD_MODES
from tallyhouse.operators.sales.tills import Tills
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.workspace import create_temp_dir, stage

# Default filters and searches for the report queries.
SAVED_FILTERS = {
    "festive": SalesFilter(
        date_from=date(2024, 12, 20),
        date_to=date(2025, 1, 12),
        sources=("alpha", "beta"),
        weekdays=(4, 5, 6),
        categories=("drinks", "bowls"),
        payments=("visa", "cash"),
    ),
    "members": SalesFilter(
        outlets=("GRAND QUILLON",),
        months=("2024-12",),
        discounts=("member 10%", "student 15%"),
    ),
    "launch": SalesFilter(
        weeks=("2024-W49", "2025-W01"), products=("plum tea", "ember tofu flat noodles")
    ),
}
FACET_SELECTION = SalesFilter(
    date_from=date(2024, 12, 8),
    date_to=date(2025, 1, 24),
    outlets=("GRAND QUILLON",),
    months=("2024-12",),
    categories=("DRINKS", "NOODLES"),
    discounts=("MEMBER 10%", "STUDENT 15%"),
    payments=("VISA", "CASH"),
)
FACET_REQUESTS = {"narrowed": FACET_SELECTION, "open": SalesFilter()}
CAMPAIGN_BASE = SalesFilter(
    date_from=date(2024, 12, 9),
    date_to=date(2025, 1, 26),
    sources=("alpha", "beta"),
    weekdays=(1, 2, 3, 4, 5, 6),
    categories=("DRINKS", "BOWLS", "NOODLES", "GRILL"),
    payments=("VISA", "MASTER", "NETS", "CASH"),
)
SAVED_SEARCHES = ("", "ginger VISA", "quillon 2025-01 tea", "10%", "no.2", "AÇAÍ")


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled sales lines with category, payment methods and report net sales."""
    return Tills.in_folder(spark, data_dir).detail


def filtered_receipt_totals(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, SalesFilter] = SAVED_FILTERS,
) -> DataFrame:
    """Summarise the lines and tenders that match each named filter, per receipt."""
    tills = Tills.in_folder(spark, data_dir).within(*selections.values())
    return filters.summarize_filtered_receipts(
        tills.categorised_lines, tills.tenders, selections
    )


def filter_facets(
    spark: SparkSession, data_dir: str, selection: SalesFilter = FACET_SELECTION
) -> DataFrame:
    """Return the available options for each report facet, with all other filters applied."""
    tills = Tills.in_folder(spark, data_dir)
    lines = tills.live_values("item_name", "disc_name")
    return filters.get_facet_options(lines, tills.tenders, tills.items, selection)


def campaign_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the campaign change log into the store in batches and return the campaigns."""
    store = CampaignStore(spark, output_dir or create_temp_dir(spark, "campaigns"))
    store.apply_log(read_table(spark, data_dir, "campaign_log"), batches)
    return store.campaigns()


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved campaign's results per store and item or discount."""
    lines = Tills.in_folder(spark, data_dir).categorised_lines
    return campaigns.compute_campaign_results(lines, _load_campaigns(spark, data_dir))


def _load_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = stage(
        campaigns.parse_changes(read_table(spark, data_dir, "campaign_log"))
    )
    return stage(campaigns.apply_changes(changes))
