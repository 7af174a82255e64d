"""Business rules. Operators take them as arguments, so each chain can override the defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal


@dataclass(frozen=True)
class SalesRules:
    """Source-specific POS calculation rules and payment method groupings."""

    # Sources whose warehouse net amount deducts tax on all lines, not just takeaway lines.
    warehouse_all_tax_sources: tuple[str, ...] = ("alpha",)
    # Sources whose report net amount deducts tax on takeaway lines only.
    report_takeaway_tax_sources: tuple[str, ...] = ("beta",)
    # Sources that count a discount once per line, regardless of quantity.
    discount_per_line_sources: tuple[str, ...] = ("beta",)
    wastage_payment: str = "WASTAGE"
    # Payment methods that close a receipt without collecting money.
    unpaid_payments: tuple[str, ...] = ("WASTAGE", "STAFF MEAL")
    # (payment family, identifying substrings) pairs; the first match takes precedence.
    payment_families: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("AMEX", ("AMEX",)),
        ("MASTER CARD", ("MASTER", "MC")),
        ("VISA", ("VISA",)),
        ("VOUCHER", ("VOUCHER",)),
        ("DBS MAX", ("DBS", "MAX")),
        ("NETS", ("NETS",)),
        ("GRABPAY", ("GRAB",)),
        ("TOUCH N GO", ("TOUCH",)),
        ("BANK TRANSFER", ("BANK", "TRANSFER")),
        ("EWALLET", ("EWALLET",)),
        ("CASH", ("CASH",)),
    )


@dataclass(frozen=True)
class JournalRules:
    """Keywords, terminal IDs and store code mappings used to parse POS journals."""

    tax_keyword: str = "GST"
    tax_line_name: str = "GST 9%"
    tax_rate: float = 0.09
    # Substrings that classify a journal row as a payment.
    payment_keywords: tuple[str, ...] = (
        "VISA",
        "MASTER",
        "AMEX",
        "CASH",
        "UNIONPAY",
        "NETS",
        "DBS",
        "MAX",
        "GRAB",
        "VOUCHER",
    )
    dine_in_terminals: tuple[str, ...] = ("T004", "T005", "T006")
    takeaway_terminals: tuple[str, ...] = ("T001",)
    # The first digit of a store code identifies the brand.
    brand_by_prefix: tuple[tuple[str, str], ...] = (("3", "alpha"), ("4", "gamma"))
    default_brand: str = "beta"


@dataclass(frozen=True)
class MailRules:
    """Lowercase keywords for classifying order emails, and the mandatory CC recipients."""

    spreadsheet_endings: tuple[str, ...] = (".xlsx", ".xls")
    amendment_keywords: tuple[str, ...] = ("amend", "adment")
    order_keywords: tuple[str, ...] = ("weekly order", "order form", "ordering")
    order_subject_keywords: tuple[str, ...] = ("weekly", "order")
    # English and Chinese phrases that mark the start of an email signature.
    sign_offs: tuple[str, ...] = (
        "regards",
        "thanks",
        "thank you",
        "cheers",
        "sincerely",
        "此致",
        "敬礼",
        "祝好",
        "謝謝",
        "感謝",
        "致敬",
        "敬上",
        "顺祝商祺",
        "顺颂时祺",
        "顺颂商祺",
        "顺致敬意",
        "敬請",
        "順頌",
    )
    empty_body: str = "(无正文)"
    mandatory_cc: tuple[str, ...] = ("ops@chain.example", "buying@chain.example")


@dataclass(frozen=True)
class SuppliesTerms:
    """A supplier's row range in the monthly supplies workbook, and its trading terms."""

    supplier: str
    first_row: int
    last_row: int
    measure: Literal["amount", "cartons"]
    minimum: int | None = None
    brand_minimums: Mapping[str, int] = field(default_factory=dict)
    # Whether an empty order counts as below the minimum.
    must_order: bool = False
    # Delivery weekdays (Monday = 0); None falls back to each outlet's schedule.
    delivery_days: tuple[int, ...] | None = None


SALES_RULES = SalesRules()
JOURNAL_RULES = JournalRules()
MAIL_RULES = MailRules()
SUPPLIES_TERMS = (
    SuppliesTerms(
        "Tovrin",
        first_row=4,
        last_row=37,
        measure="amount",
        brand_minimums={"Dine-In": 150, "Kitchen": 150, "Kiosk": 100},
        must_order=True,
    ),
    SuppliesTerms(
        "Quelbo",
        first_row=41,
        last_row=43,
        measure="cartons",
        minimum=2,
        delivery_days=(0, 1, 2, 3, 4),
    ),
    SuppliesTerms(
        "Ulmara",
        first_row=47,
        last_row=64,
        measure="amount",
        minimum=80,
        delivery_days=(0, 1, 2, 3, 4, 5, 6),
    ),
)
