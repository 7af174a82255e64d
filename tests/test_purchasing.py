"""Tests for the purchasing jobs across repeated runs. All emails and addresses are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.jobs.intake import IntakeLedger
from tallyhouse.jobs.packs import AmendmentPacks, OutletPacks, SupplierPacks
from tallyhouse.jobs.purchasing import (
    run_monthly_supplies,
    run_weekly_purchasing,
    get_weekly_table,
)
from tallyhouse.operators.mail.intake import AMENDMENT
from tallyhouse.operators.purchasing import config
from tallyhouse.operators.purchasing.checklist import search_checklist
from tallyhouse.operators.purchasing.outlets import match_pattern
from tallyhouse.plans.mail.queries import weekly_order_intake
from tests.helpers import (
    NOON,
    list_parquet_files,
    create_df,
    mail,
    collect_sorted_rows,
    write_tables,
)
from tests.order_forms import WEEK_START, form, make_sheet_cells

SETTINGS_ROWS = [
    (1, "Suppliers", "Acme", "TO", "orders@acme.example"),
    (2, "Suppliers", "Bo", "TO", None),
    (3, "Supplier Requirements", "Acme", "AB1, CD2", None),
    (4, "Delivery Schedule", "Bo", "ALL", "Tue, Fri"),
]


@pytest.fixture(scope="module")
def outlets(spark):
    outlet_rows = [
        (1, "AB1", "Diner North", "north@shop.example", None, "1 High St"),
        (2, "CD2", "Diner South", "south@shop.example", None, "2 Low St"),
    ]
    return create_df(spark, "outlets", outlet_rows)


@pytest.fixture(scope="module")
def settings(spark):
    return create_df(spark, "supplier_config", SETTINGS_ROWS)


def cells(spark, *sheets):
    return create_df(spark, "form_cells", [cell for sheet in sheets for cell in sheet])


def report(spark, folder, *columns):
    return collect_sorted_rows(spark.read.csv(str(folder), header=True), *columns)


def test_late_sheet_replaces_cells_for_its_outlet_only(spark, tmp_path):
    store = SupplierPacks(spark, str(tmp_path))
    other_form = form("weekly/CD2_a.xlsx")
    late_form = form("late/AB1_b.xlsx", products=["Salt"])
    forms = cells(
        spark,
        form("weekly/AB1_a.xlsx", products=["Rice", "Oil"]),
        other_form,
        late_form,
    )
    store.pack_weekly(forms)
    store.summarise()
    for _ in range(2):
        store.append_late(forms)
        packed_rows = collect_sorted_rows(
            store.pack_of(WEEK_START, "Acme"), *forms.columns
        )
        assert packed_rows == collect_sorted_rows(cells(spark, other_form, late_form))
    assert collect_sorted_rows(store.list_outlets(), "supplier", "outlet") == [
        ("Acme", "AB1"),
        ("Acme", "CD2"),
    ]
    store.summarise()
    totals = store.summaries.read().filter("is_total")
    assert collect_sorted_rows(totals, "product", "qty_mon", "qty_tue") == [
        ("Rice", 2, None),
        ("Salt", 2, None),
    ]


def test_repacking_replaces_outlet_pack_and_reports_validation_errors(
    spark, outlets, settings, tmp_path
):
    store = OutletPacks(spark, str(tmp_path))
    schedules = config.get_delivery_schedules(settings)
    initial_forms = [
        form("weekly/a.xlsx"),
        form("weekly/b.xlsx", "Old", outlet="Diner South"),
    ]
    store.pack(cells(spark, *initial_forms), outlets, schedules)
    updated_forms = [
        form("weekly/c.xlsx", supplier, outlet="Diner South")
        for supplier in ("Acme", "Bo")
    ]
    store.pack(cells(spark, *updated_forms), outlets, schedules)
    assert collect_sorted_rows(store.contents(), "outlet_code", "suppliers") == [
        ("AB1", ["Acme"]),
        ("CD2", ["Acme"]),
    ]
    rejected = report(
        spark, tmp_path / "rejected_sheets", "sheet_name", "order_date", "allowed_days"
    )
    assert rejected == [("Bo", "2025-01-06", "Tue, Fri")]
    mismatches = report(
        spark, tmp_path / "address_mismatches", "form_address", "listed_address"
    )
    assert set(mismatches) == {("1 High St", "2 Low St")}


def test_repacking_amendment_replaces_its_entry(spark, tmp_path):
    store = AmendmentPacks(spark, str(tmp_path))
    store.pack(
        cells(spark, *(form(f"amendment/{name}.xlsx", fill="FFFF00") for name in "abc"))
    )
    store.pack(
        cells(
            spark,
            form("amendment/a.xlsx", "Bo", fill="ffff00"),
            form("amendment/b.xlsx"),
        )
    )
    assert collect_sorted_rows(
        store.entries(), "entry_name", "pack_name", "yellow_cells"
    ) == [
        ("a", "Bo_Amendment_2", 10),
        ("c", "Acme_Amendment_2", 10),
    ]


def test_ledger_ingests_only_latest_form_and_is_idempotent(spark, outlets, tmp_path):
    ledger = IntakeLedger(spark, str(tmp_path))
    north_mail = [mail(1, "old.xlsx", NOON - timedelta(hours=1)), mail(2, "new.xlsx")]
    south_mail = [mail(3, "form.xls", sender="south@shop.example")]
    assert ledger.take_in(create_df(spark, "mail_messages", north_mail), outlets) == (
        1,
        0,
    )
    assert ledger.take_in(
        create_df(spark, "mail_messages", north_mail + south_mail), outlets
    ) == (1, 1)
    files = list_parquet_files(tmp_path)
    assert ledger.take_in(
        create_df(spark, "mail_messages", north_mail + south_mail), outlets
    ) == (0, 2)
    assert list_parquet_files(tmp_path) == files
    assert collect_sorted_rows(ledger.table.read(), "attachment_name") == [
        ("form.xls",),
        ("new.xlsx",),
    ]


def test_orders_and_amendments_use_separate_ledgers(spark, outlets, tmp_path):
    messages = create_df(
        spark, "mail_messages", [mail(1, "a.xlsx"), mail(2, "Amendement.xlsx")]
    )
    ledgers = IntakeLedger(spark, str(tmp_path)), IntakeLedger(
        spark, str(tmp_path), AMENDMENT
    )
    for ledger in ledgers:
        ledger.take_in(messages, outlets)
    assert [
        collect_sorted_rows(ledger.current(), "message_id") for ledger in ledgers
    ] == [[(1,)], [(2,)]]


def test_weekly_run_uses_resubmitted_workbook(spark, outlets, settings, tmp_path):
    original_path = "weekly/first.xlsx"
    resent_path = "late/second.xlsx"
    forms = cells(
        spark,
        form(original_path),
        form(original_path, "Bo"),
        form(resent_path, products=["Oil"]),
        form(resent_path, "Zed", outlet="Dinner Nrth"),
    )
    inbox = [mail(1, original_path), mail(2, "lost.xlsx", sender="south@shop.example")]
    for messages in (inbox, [*inbox, mail(3, resent_path)]):
        result = run_weekly_purchasing(
            create_df(spark, "mail_messages", messages),
            forms,
            outlets,
            settings,
            str(tmp_path),
        )
    assert collect_sorted_rows(
        result.demand, "supplier", "product", "qty", "is_listed"
    ) == [
        ("Acme", "Oil", 2, True),
        ("Zed", "Rice", 2, False),
    ]
    store = SupplierPacks(spark, str(tmp_path))
    assert collect_sorted_rows(store.sheets(), "supplier", "file_path") == [
        ("Acme", resent_path),
        ("Zed", resent_path),
    ]
    assert set(collect_sorted_rows(store.summaries.read(), "supplier")) == {
        ("Acme",),
        ("Zed",),
    }
    expected_statuses = [
        ("Acme", "AB1", "covered"),
        ("Acme", "CD2", "missing"),
        ("Bo", "-", "no_file"),
    ]
    checklist, unknown_outlets = (
        get_weekly_table(spark, str(tmp_path), name).read()
        for name in ("checklist", "unknown_outlet_names")
    )
    assert (
        collect_sorted_rows(checklist, "supplier", "outlet", "status")
        == expected_statuses
    )
    assert collect_sorted_rows(unknown_outlets, "typed_name") == [("Dinner Nrth",)]
    assert collect_sorted_rows(
        search_checklist(result.checklist, "c-d 2", "outlet"), "status"
    ) == [("missing",)]
    assert collect_sorted_rows(result.manifest, "attachment", "subject") == [
        ("Acme_Week_2", "January - Week 1")
    ]
    assert collect_sorted_rows(result.missing_workbooks, "outlet_code") == [("CD2",)]


def test_single_week_run_preserves_other_week_partitions(
    spark, outlets, settings, tmp_path
):
    next_week = WEEK_START + timedelta(days=7)
    next_week_noon = NOON + timedelta(days=7)
    weeks = {"a": WEEK_START, "b": next_week, "c": WEEK_START, "d": next_week}
    forms = cells(
        spark,
        *(form(f"weekly/{name}.xlsx", name, week=week) for name, week in weeks.items()),
    )
    inbox = [
        mail(
            message_id,
            f"weekly/{name}.xlsx",
            NOON if week == WEEK_START else next_week_noon,
        )
        for message_id, (name, week) in enumerate(weeks.items())
    ]

    def run_and_list_first_week_files(messages, week=None):
        tables = create_df(spark, "mail_messages", messages), forms, outlets, settings
        run_weekly_purchasing(*tables, str(tmp_path), week=week)
        return {
            name
            for name in list_parquet_files(tmp_path)
            if f"week_start={WEEK_START}" in name
        }

    assert (
        run_and_list_first_week_files(inbox[:2])
        == run_and_list_first_week_files(inbox, next_week)
        != set()
    )
    weekly_tables = [
        get_weekly_table(spark, str(tmp_path), name)
        for name in ("orders", "supplier_demand")
    ]
    store = SupplierPacks(spark, str(tmp_path))
    for table in (*weekly_tables, store.cells, store.summaries):
        assert set(collect_sorted_rows(table.read(), "week_start", "supplier")) == {
            (WEEK_START, "a"),
            (next_week, "d"),
        }
    with pytest.raises(ValueError, match="Tuesday"):
        run_and_list_first_week_files(inbox, date(2025, 1, 7))


def test_persisted_ledger_returns_latest_submission_per_sender(spark, tmp_path):
    outlet_rows = [(1, "AB1", None, "north@shop.example")]
    inbox = [mail(1, "a.xlsx"), mail(2, "b.xlsx")]
    for count in (1, 2):
        folder = write_tables(
            tmp_path, {"outlets": outlet_rows, "mail_messages": inbox[:count]}
        )
        submissions = weekly_order_intake(spark, folder, str(tmp_path / "kept"), runs=1)
        assert collect_sorted_rows(submissions, "message_id") == [(count,)]


def test_supplies_run_overwrites_only_its_month(spark, tmp_path):
    def make_district_sheets(row_no, saved_at):
        outlet_cells = {
            (2, 2): "Kiosk",
            (2, 3): "Quay",
            (2, 4): "AB1",
            (2, 7): "Mon/Wed",
        }
        grids = {"Data": outlet_cells, "AB1": {(row_no, 12): 1.0}}
        path = f"supplies/{saved_at:%m}.xlsx"
        return [
            make_sheet_cells(path, name, grid, saved_at=saved_at)
            for name, grid in grids.items()
        ]

    december = datetime(2023, 12, 15)
    january = datetime(2024, 1, 15)
    run_monthly_supplies(
        cells(
            spark,
            *make_district_sheets(47, december),
            *make_district_sheets(41, january),
        ),
        str(tmp_path),
    )
    header_only_sheet = make_sheet_cells(
        "supplies/blank.xlsx", "Data", {(1, 2): "Brand"}
    )
    result = run_monthly_supplies(
        cells(spark, *make_district_sheets(4, january), header_only_sheet),
        str(tmp_path),
    )
    assert collect_sorted_rows(result.orders, "supplier", "delivery_date") == [
        ("Tovrin", date(2024, 2, 5)),
        ("Ulmara", date(2024, 1, 1)),
    ]
    assert not any("Quelbo" in name for name in list_parquet_files(tmp_path))
    assert ("Tovrin", "below") in collect_sorted_rows(
        result.minimum_check, "supplier", "status"
    )
    assert collect_sorted_rows(result.files_without_outlets) == [
        ("supplies/blank.xlsx",)
    ]


def test_config_accepts_csv_schedule_and_missing_sheets(
    spark, outlets, settings, tmp_path
):
    path = tmp_path / "schedule.csv"
    path.write_text('supplier,outlet_code,delivery_days\nacme,,"Mon,Wed"\n')
    purchasing_config = config.PurchasingConfig.load(
        outlets, config.with_schedule_csv(spark, settings, str(path))
    )
    assert collect_sorted_rows(purchasing_config.schedules) == [
        (1, "ACME", "ALL", "Mon,Wed")
    ]
    assert purchasing_config.templates.isEmpty()
    assert collect_sorted_rows(purchasing_config.counts()) == [(2, 2)]


def test_pattern_matches_literally_except_for_wildcards_and_alternation(spark):
    patterns = ["b.*a", "a.c|(x", "|", "aa.*aa", ".*"]
    rules = [
        {"row_id": i, "outlet_code": "C", "name_pattern": pattern}
        for i, pattern in enumerate(patterns)
    ]
    expected = {
        "B\nA": 0,
        "ab": 4,
        "abc": 4,
        "a.c": 1,
        "1(X": 1,
        "aaa": 4,
        "aaaa": 3,
        " ": None,
    }
    names = create_df(spark, "typed_name string", [(name,) for name in expected])
    matched = match_pattern(names, create_df(spark, "outlets", rules))
    assert dict(collect_sorted_rows(matched, "typed_name", "rule_id")) == expected
