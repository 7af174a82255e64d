from datetime import date, datetime

import pytest

from tallyhouse.jobs.masters import MasterData, UnreadableWorkbookError
from tallyhouse.operators.purchasing import config
from tallyhouse.plans.purchasing.queries import (
    workbook_cell_extract,
    workbook_order_lines,
    workbook_supplier_packs,
)
from tallyhouse.sources.workbooks import (
    CELL_BATCH_SIZE,
    extract_cells,
    read_drop_folder,
)
from tallyhouse.sources.xlsx import read_cells
from tests.helpers import NOON, create_df, collect_sorted_rows, write_tables
from tests.order_forms import build_order_workbook
from tests.workbook_builder import (
    CUSTOM_DATE,
    QUOTED_LETTERS,
    YELLOW,
    build_sheet_xml,
    build_workbook,
)


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_reads_all_cell_types():
    row_xml = f"""<row r="7">
        <c r="A7" t="s"><v>0</v></c>
        <c r="B7" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>
        <c r="C7" t="b"><f>1=1</f><v>1</v></c>
        <c r="D7" t="e"><f>1/0</f><v>#DIV/0!</v></c>
        <c r="E7" t="str"><f>A7</f><v>cached</v></c>
        <c r="F7"><f>A1</f></c>
        <c r="G7" s="{YELLOW}"/>
        <c r="H7" s="{QUOTED_LETTERS}"><v>0</v></c>
        <c r="AB7" s="{CUSTOM_DATE}"><v>45659.4999999</v></c>
    </row>"""
    shared_strings = (
        "<si><r><t> rich</t></r><r><t> 海 </t></r><rPh><t>reading</t></rPh></si>"
    )
    parsed_cells = {
        cell[1:3]: cell[5:]
        for cell in read_cells(build_workbook({"One": row_xml}, shared_strings))
    }
    assert parsed_cells == {
        (7, 1): (" rich 海 ", None, None, None),
        (7, 2): ("inline", None, None, None),
        (7, 3): ("TRUE", None, None, None),
        (7, 4): ("#DIV/0!", None, None, None),
        (7, 5): ("cached", None, None, None),
        (7, 7): (None, None, None, "ffffff00"),
        (7, 8): (None, 0.0, None, None),
        (7, 28): (None, None, NOON, None),
    }


def test_drop_folder_extraction_tolerates_corrupt_files(spark, tmp_path):
    valid_workbook = build_workbook(
        {"First": build_sheet_xml([["a"]]), "Second": build_sheet_xml([[None, 2]])},
        hidden=["Second"],
    )
    # The corrupt files are synthetic test data.
    files = {
        "good 100%.xlsx": valid_workbook,
        "cut.xlsx": valid_workbook[:200],
        "half.xlsx": build_workbook(
            {"Fine": build_sheet_xml([["a"]]), "Broken": "<row>"}
        ),
        "~$good.xlsx": valid_workbook,
        "notes.txt": b"hello",
    }
    weekly_folder = tmp_path / "drop box" / "weekly"
    weekly_folder.mkdir(parents=True)
    for name, content in files.items():
        (weekly_folder / name).write_bytes(content)
    cells = workbook_cell_extract(
        spark, "", str(tmp_path / "out"), drop_folder=str(weekly_folder.parent)
    )
    assert collect_sorted_rows(cells) == [
        ("weekly/cut.xlsx", *[None] * 9, True),
        ("weekly/good 100%.xlsx", 1, 1, 1, "First", True, "a", None, None, None, False),
        (
            "weekly/good 100%.xlsx",
            2,
            1,
            2,
            "Second",
            False,
            None,
            2.0,
            None,
            None,
            False,
        ),
        ("weekly/half.xlsx", *[None] * 9, True),
    ]
    errors = collect_sorted_rows(
        spark.read.csv(str(tmp_path / "out" / "unreadable_files"), header=True)
    )
    assert [error.split(":")[0] for _, error in errors] == ["BadZipFile", "ParseError"]


def test_folder_and_table_sources_match_for_empty_files_and_special_names(
    spark, tmp_path
):
    names = [
        "ok.xlsx",
        "_AB1.xlsx",
        ".dot.xlsx",
        "_old/a.xlsx",
        "_a=b.xlsx",
        "x+y/海 [1].xlsx",
    ]
    files = {name: build_workbook({"One": build_sheet_xml([[name]])}) for name in names}
    files |= {"empty.xlsx": b"", "_old/_empty.xlsx": b""}
    table_df = create_df(
        spark,
        "workbook_files",
        [(name, NOON, content) for name, content in files.items()],
    )
    folder_df = read_drop_folder(spark, write_files(tmp_path / "drop [1]", files))
    folder_rows = collect_sorted_rows(extract_cells(folder_df).drop("saved_at"))
    assert folder_rows == collect_sorted_rows(extract_cells(table_df).drop("saved_at"))
    assert [row[0] for row in folder_rows] == sorted(files)


def test_large_workbook_with_corrupt_last_sheet_yields_only_error_row(spark):
    # The corrupt sheet is synthetic test data.
    content = build_workbook(
        {"Long": build_sheet_xml([[1, 2]] * CELL_BATCH_SIZE), "Broken": "<row>"}
    )
    cells = extract_cells(
        create_df(spark, "workbook_files", [("a.xlsx", NOON, content)])
    )
    assert collect_sorted_rows(
        cells.selectExpr("row_no", "error LIKE 'ParseError%'")
    ) == [(None, True)]


def test_sheet_larger_than_batch_size_round_trips(spark):
    rows = [[f"row {i}", i / 8] for i in range(CELL_BATCH_SIZE)]
    files = create_df(
        spark,
        "workbook_files",
        [("long.xlsx", NOON, build_workbook({"One": build_sheet_xml(rows)}))],
    )
    cells = collect_sorted_rows(
        extract_cells(files), "row_no", "col_no", "cell_text", "cell_number"
    )
    assert [text or number for *_, text, number in cells] == [
        cell for row in rows for cell in row
    ]


def test_extracts_order_lines_from_workbooks_and_reports_skipped_files(spark, tmp_path):
    form_rows = [
        [None, "Description", None, None, None, "13-Jan", datetime(2025, 1, 14)],
        [None, "Rice", "米", None, "kg", 2.9],
    ]
    files = [
        {
            "file_path": path,
            "saved_at": NOON,
            "content": build_workbook({"Acme": build_sheet_xml(form_rows)}),
        }
        for path in (
            "weekly/2025-01-13/AB1.xlsx",
            "weekly/2025-01-20/AB1.xlsx",
            "weekly/AB1.xlsx",
        )
    ]
    files.append(
        {"file_path": "late/2025-01-13/CD2.xlsx", "saved_at": NOON, "content": b""}
    )
    folder = write_tables(tmp_path, {"workbook_files": files})
    lines = workbook_order_lines(spark, folder, str(tmp_path / "out"))
    skipped = spark.read.csv(str(tmp_path / "out" / "skipped_files"), header=True)
    assert collect_sorted_rows(skipped, "file_path", "status") == [
        ("late/2025-01-13/CD2.xlsx", "unreadable"),
        ("weekly/AB1.xlsx", "misfiled"),
    ]
    assert collect_sorted_rows(
        lines, "file_path", "product_alt", "delivery_date", "qty"
    ) == [
        ("weekly/2025-01-13/AB1.xlsx", "米", date(2025, 1, 13), 2),
        ("weekly/2025-01-13/AB1.xlsx", "米", date(2025, 1, 14), 0),
    ]


def test_reads_settings_from_workbook(spark):
    rows = [["Supplier", "Outlets"], ["Acme", "AB1"], ["acme", 313]]
    content = build_workbook({"Supplier Requirements": build_sheet_xml(rows)})
    cells = extract_cells(
        create_df(spark, "workbook_files", [("settings.xlsx", NOON, content)])
    )
    required_outlets = config.get_required_outlets(config.settings_from_cells(cells))
    assert collect_sorted_rows(required_outlets, "supplier_key", "outlet_code") == [
        ("ACME", "313")
    ]


def test_supplier_packs_report_status_for_every_weekly_file(spark, tmp_path):
    order = build_order_workbook({"Rice": 2, "Oil": 3, "Salt": 0})
    cases = {
        "2025-01-06/AB1_1.xlsx": (order, "superseded"),
        "2025-01-06/AB1_2.xlsx": (order, "packed"),
        "2025-01-06/CD2.xlsx": (build_order_workbook({"Rice": 0}), "no_order"),
        "2025-01-06/_blank.xlsx": (build_workbook({"Acme": ""}), "no_order"),
        "2025-01-06/deeper/AB1.xlsx": (order, "misfiled"),
        "2025-01-06/empty.xlsx": (b"", "unreadable"),
        "2025-01-07/empty.xlsx": (b"", "misfiled"),
        "~$AB1.xlsx": (order, "ignored"),
    }
    files = {f"weekly/{name}": content for name, (content, _) in cases.items()}
    drop_folder = write_files(
        tmp_path / "drop", {**files, "late/2025-01-06/AB1.xlsx": order}
    )
    result = workbook_supplier_packs(spark, "", str(tmp_path / "packs"), drop_folder)
    assert collect_sorted_rows(
        result, "file_path", "status", "pack_name", "ordered_lines", "qty"
    ) == [
        (
            f"weekly/{name}",
            status,
            *(("Acme_Week_2", 2, 5) if status == "packed" else [None] * 3),
        )
        for name, (_, status) in cases.items()
    ]


def test_master_data_loads_lookups_and_handles_corrupt_workbooks(
    spark, tmp_path, caplog
):
    settings_sheets = {
        "Outlets": build_sheet_xml([["Code"], [], ["ab1", "Diner North"]]),
        "Suppliers": build_sheet_xml(
            [["Supplier"], ["Acme", None, "Orders@Acme.example"]]
        ),
    }
    stock_rows = [
        ["Stock", "Dept", "AC_GROUP"],
        ["007", "海\n鮮", "takeaway"],
        ["007", "Later"],
    ]
    files = {
        "settings.xlsx": build_workbook(settings_sheets),
        "stock.xlsx": build_workbook({"A": build_sheet_xml(stock_rows)}),
    }
    folder = write_files(
        tmp_path, {**files, "cut.xlsx": b"damage made up for the test"}
    )
    master_data = MasterData(spark, f"{folder}/lookups")
    master_data.load(f"{folder}/settings.xlsx", f"{folder}/stock.xlsx")
    with pytest.raises(
        UnreadableWorkbookError, match="cut.xlsx cannot be read: BadZipFile"
    ):
        master_data.load(f"{folder}/cut.xlsx", f"{folder}/missing.xlsx")
    assert collect_sorted_rows(
        master_data.config().listing().withColumn("row_id", config.sheet_row_number())
    ) == [
        ("contact", 2, "TO", "Acme", "orders@acme.example"),
        ("outlet", 3, "Dine-In", "AB1", ""),
    ]
    assert collect_sorted_rows(master_data.stock()) == [
        ("007", "海\n鮮", "takeaway", "", "TAKEAWAY", 2)
    ]
    master_data.load(f"{folder}/settings.xlsx", f"{folder}/cut.xlsx")
    assert master_data.stock().isEmpty() and "cut.xlsx cannot be read" in caplog.text
