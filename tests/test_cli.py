from datetime import datetime

from tallyhouse.cli import main
from tallyhouse.jobs.facts import FactStore
from tallyhouse.jobs.journal import JournalStore
from tallyhouse.sources.schemas import RECEIPT_TABLES
from tests.helpers import create_df, collect_sorted_rows, make_pos_row, write_tables
from tests.workbook_builder import build_sheet_xml, build_workbook


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "Receipts and warehouse net sales per store and day." in capsys.readouterr().out
    )


def test_query_writes_result_and_persists_tables(spark, awkward_dir, tmp_path):
    path_args = f"--data {awkward_dir} --store {tmp_path}/kept --to {tmp_path}"
    main(f"query amendment_packs {path_args}".split())
    cell_counts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/amendment_packs"), "cell_count"
    )
    cells_df = spark.read.parquet(f"{tmp_path}/kept/amendment_packs")
    assert sum(count for (count,) in cell_counts) == cells_df.count() > 0


def test_sync_backfill_facts_and_reports_end_to_end(spark, tmp_path):
    lake_arg = f"--lake {tmp_path}/lake"
    sale = make_pos_row(item_name="Tea", sub_total=5)
    write_tables(tmp_path, {"pos_lines": [make_pos_row(item_name="Typo", sub_total=1)]})
    main(f"sync --data {tmp_path} {lake_arg}".split())
    write_tables(
        tmp_path,
        {"pos_lines": [sale, sale, make_pos_row(item_name="Bun", sub_total=3)]},
    )
    main(
        f"backfill --data {tmp_path} {lake_arg} --date-from 2025-01-02 --date-to 2025-01-02".split()
    )
    main(f"facts {lake_arg} --store {tmp_path}/facts".split())
    assert collect_sorted_rows(
        FactStore(spark, f"{tmp_path}/facts").read().summary(), "net_sales"
    ) == [(8,)]
    report_args = (
        "--reports product --modes Monthly --products tea --weekdays 3 --totals-only"
    )
    main(f"reports {lake_arg} --to {tmp_path}/out {report_args}".split())
    report_df = spark.read.csv(f"{tmp_path}/out/product", header=True)
    assert collect_sorted_rows(report_df, "period", "outlet", "gross_sales") == [
        ("2025-01", "alpha All", "5.0")
    ]


def test_sales_run_for_date_range_populates_monthly_store_for_reports(spark, tmp_path):
    sales = [
        make_pos_row(item_name="Tea", c_date=datetime(2025, 1, day))
        for day in (1, 2, 3)
    ]
    write_tables(
        tmp_path, {"pos_lines": [*sales, make_pos_row(source_database="beta")]}
    )
    store_dir = tmp_path / "sales"
    date_args = "--date-from 2025-01-02 --date-to 2025-01-02"
    main(
        f"sales --data {tmp_path} --store {store_dir} --sources alpha {date_args}".split()
    )
    store_args = f"--lake {store_dir}/lake --store {store_dir}/monthly"
    main(f"reports {store_args} --to {tmp_path}/out --reports detail".split())
    report_df = spark.read.csv(f"{tmp_path}/out/detail", header=True)
    assert collect_sorted_rows(report_df, "source_database", "business_date") == [
        ("alpha", "2025-01-02")
    ]


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    for name, rows in zip(RECEIPT_TABLES, ([make_pos_row(sub_total=5)], [], [])):
        create_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}")
    main(
        f"stream --inbox {tmp_path} --lake {tmp_path}/lake --store {tmp_path}/facts".split()
    )
    assert collect_sorted_rows(
        FactStore(spark, f"{tmp_path}/facts").read().summary(), "net_sales"
    ) == [(5,)]


def test_imports_journals_without_stock_list(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    rows = [["901-A1"], ["7", None, "Tea", None, None, 1, None, None, 3, 0]]
    (tmp_path / "drop" / "day.xlsx").write_bytes(
        build_workbook({"Journal": build_sheet_xml(rows)})
    )
    main(f"journals --inbox {tmp_path}/drop --store {tmp_path}/journal".split())
    lines_df = JournalStore(spark, f"{tmp_path}/journal").read().lines
    assert collect_sorted_rows(lines_df, "file_path", "item_name", "sub_total") == [
        ("day.xlsx", "Tea", 3)
    ]
