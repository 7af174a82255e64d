from datetime import date, datetime

import pytest
from tallyhouse.plans.journal.queries import journal_load, journal_workbook_import
from tallyhouse.plans.statements import inline_dependencies
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    NOON,
    assert_equals_sql,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from tests.workbook_builder import build_sheet_xml, build_workbook

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))
STOCK_ROWS = [
    (1, ["Stock", "Dept", "AC_GROUP"]),
    (2, ["1", "Grill", "DINE-IN"]),
    (3, ["2", "Grill", "DINE-IN"]),
    (4, ["3", "Takeaway", "TAKEAWAY"]),
]


def make_receipt_rows(receipt_no="901-A0001", payment="VISA: 52.16"):
    rows = [
        {"A": receipt_no},
        {"A": datetime(2024, 1, 2, 12, 30), "B": "T004"},
        {"A": "001", "C": "Bowl", "F": 3, "I": 30, "J": 0},
        {"A": 2, "C": "Soup", "F": 1, "I": 10},
        {"A": "3", "C": "Box", "F": 1, "I": 10},
        {"A": "D1", "C": "$DISC 5", "F": 1, "I": -5},
        {"C": "SERVICE CHARGE 10%", "I": 3.6},
        {"C": "GST 9%", "I": 3.56},
        {"C": payment},
        {"G": "RCP. AMOUNT", "H": 52.16, "I": 3.56},
    ]
    return [[row.get(letter) for letter in "ABCDEFGHIJ"] for row in rows]


def journal(spark, *files):
    rows = [
        (
            path,
            row_no,
            load_date,
            ["" if cell is None else str(cell) for cell in cells],
            [isinstance(cell, (int, float)) for cell in cells],
        )
        for path, load_date, sheet in files
        for row_no, cells in enumerate(sheet, 1)
    ]
    return create_df(spark, "journal_rows", rows)


def test_journal_load_tolerates_corrupt_stock_file(spark, tmp_path, caplog):
    rows = journal(spark, ("a", MONDAY, make_receipt_rows())).toArrow().to_pylist()
    data_dir = write_tables(tmp_path, {"journal_rows": rows})
    (tmp_path / "stock_sheet.parquet").write_bytes(b"damage made up for the test")
    assert collect_sorted_rows(
        journal_load(spark, data_dir), "receipts", "line_count"
    ) == [(1, 5)]
    assert "stock list cannot be read" in caplog.text


def test_workbook_import_matches_receipts_from_source_rows(spark, tmp_path):
    rows = generate_edge_case_tables(seed=2)["journal_rows"]
    sheets = {}
    for row in sorted(rows, key=lambda row: row["row_no"]):
        typed_cells = zip(row["cells"], row["is_number"])
        xml = build_sheet_xml(
            [
                [
                    float(cell) if is_number else cell or None
                    for cell, is_number in typed_cells
                ]
            ]
        )
        numbered_xml = xml.replace("<row>", f'<row r="{row["row_no"]}">')
        sheets[row["file_path"]] = sheets.get(row["file_path"], "") + numbered_xml
    files = [
        {
            "file_path": path,
            "saved_at": NOON,
            "content": build_workbook({"Journal": xml}),
        }
        for path, xml in sheets.items()
    ]
    data_dir = write_tables(tmp_path, {"journal_rows": rows, "workbook_files": files})
    expected_sql = inline_dependencies(
        """-- uses: screened_journal_receipts, journal_payments
        SELECT file_path, header_row, r.receipt_no, r.receipt_date, terminal, status, total_amount,
               line_count, count(row_no) AS payment_count
        FROM screened_journal_receipts r LEFT JOIN journal_payments USING (file_path, header_row)
        GROUP BY ALL"""
    )
    assert_equals_sql(
        journal_workbook_import(spark, data_dir), data_dir, expected_sql, min_rows=100
    )
