"""Small random input tables, sampled from a few edge-case values so that edge cases co-occur.

All names, addresses, messages and malformed JSON in this module are synthetic test data.
"""

import json
from datetime import date, datetime, time, timedelta
from random import Random

from tallyhouse.functions.dates import SERIAL_EPOCH, SHORT_WEEKDAYS
from tallyhouse.operators.running import BLOCK_ROWS

SOURCES = ["alpha", "alpha", "beta", "beta", "gamma", " alpha", " ", "a/b=1%"]
STORES = [
    "GRAND QUILLON",
    "GRAND QUILLON",
    "GRAND QUILLON　",
    "Café",
    "alpha All",
    "",
    None,
]
DAYS = [date(2024, 12, day) for day in (2, 20, 21, 30)]
DAYS += [date(2025, 1, day) for day in (3, 9, 10, 24)]
ITEMS = [
    "Plum Tea",
    "PLUM TEA",
    "\tPlum Tea",
    'Ginger Prawn,\r\n6" No.2',
    "Açaí\u0085",
    "",
    None,
]
DISCOUNTS = ["MEMBER 10%", "member 10%", "STUDENT 15% ", "", None]
PAYMENTS = [
    "CASH",
    "cash",
    "VISA",
    " VISA",
    "Cash Voucher",
    "wastage",
    "STAFF MEALS",
    "TOTAL",
    "",
    None,
]
CATEGORIES = ["DRINKS", "drinks", "BOWLS ", "NOODLES", "", None]
AMOUNTS = [None, 0, 0, 0.05, 0.25, 1, 2.35, 10, 10, -10, -2.35]

WEEKS = [date(2024, 12, 23), date(2024, 12, 30)]
CODES = ["AB1", "ab1 ", "CD2", "EF3", "X", "ALL", " ", None]
NAMES = [
    "Diner North Mall",
    "diner  north mall",
    "Kiosk @ North Mall",
    "Diner 海港",
    "A B",
    " ",
    None,
]
SUPPLIERS = [
    "Acme",
    "Acme ",
    "ACME",
    "Acme (Frozen)",
    "Ac me",
    "Bo",
    "Co. Dairy",
    "(.)",
    "Summary",
]
ADDRESSES = ["1 High St.", "1  high st", "1 High Street", "", " ", None]
EMAILS = [
    "a@shop.example",
    " A@shop.example",
    "b@shop.example",
    "OPS@chain.example",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbook files."""
    random = Random(seed)
    cells = [
        cell for index in range(60) for cell in _random_order_workbook(random, index)
    ]
    cells += [
        cell for index in range(4) for cell in _random_supplies_workbook(random, index)
    ]
    return {
        **_generate_till_tables(random),
        "campaign_log": [
            _generate_campaign_change(random, index * 3) for index in range(200)
        ],
        "journal_rows": [
            row for index in range(10) for row in _generate_journal_file(random, index)
        ],
        "stock_sheet": _generate_stock_sheet(random),
        "outlets": [_generate_outlet(random, row_id) for row_id in range(14)],
        "supplier_config": [_generate_setting(random, row_id) for row_id in range(90)],
        "form_cells": cells,
        "mail_messages": [
            _random_message(random, message_id) for message_id in range(250)
        ],
    }


def _generate_row(random: Random, **choices: list) -> dict:
    return {name: random.choice(values) for name, values in choices.items()}


def _generate_till_tables(random: Random) -> dict[str, list[dict]]:
    timestamps = [
        datetime.combine(day, day_time)
        for day in DAYS
        for day_time in (time(), time.max)
    ]
    receipts = [
        _generate_row(
            random,
            source_database=SOURCES,
            store_name=STORES,
            sales_no=["1", "2", "3", " 3", "4", None],
            c_date=[*timestamps, None],
        )
        for _ in range(400)
    ]

    def generate_pos_rows(count: int, **choices: list) -> list[dict]:
        rows = []
        for receipt in random.choices(receipts, k=count):
            delay = timedelta(hours=random.choice([0, 0, 0, 24, 25, 400]))
            uploaded_at = (receipt["c_date"] or datetime(2025, 1, 1)) + delay
            rows.append(
                {
                    **receipt,
                    "uploaded_at": uploaded_at,
                    **_generate_row(random, **choices),
                }
            )
        return rows + rows[: count // 10]

    amount_columns = (
        "qty",
        "sub_total",
        "item_sub_total",
        "disc_amt",
        "pro_disc_amt",
        "svc_amt",
        "tax_amt",
    )
    modified_times = [
        None,
        datetime(2024, 12, 15),
        datetime(2025, 1, 15, 23, 59, 59, 999999),
    ]
    return {
        "pos_lines": generate_pos_rows(
            1200,
            item_no=["1", "01", "2", "", None],
            item_name=ITEMS,
            disc_name=DISCOUNTS,
            take_away_item=["Y", "y", " Y", "N", "", None],
            **dict.fromkeys(amount_columns, AMOUNTS),
        ),
        "pos_tenders": generate_pos_rows(
            800, payment_name=PAYMENTS, tender_amt=AMOUNTS
        ),
        "pos_cancellations": generate_pos_rows(40, item_name=ITEMS, qty=AMOUNTS),
        "item_master": [
            _generate_row(
                random,
                source_database=SOURCES,
                item_name=ITEMS,
                category_code=CATEGORIES,
                m_date=modified_times,
            )
            for _ in range(50)
        ],
    }


def _generate_campaign_change(random: Random, change_id: int) -> dict:
    fields = _generate_row(
        random,
        name=["Lunch", " 迎春 "] * 6 + ["　", 7],
        date_from=["2024-12-20", None] * 6 + ["2025-02-30", "2025-1-3", "2025-01-24"],
        date_to=["2025-01-09", None] * 6 + [""],
        weekdays=[[], None, [4, 4, 0]] * 6 + [["4"], [1.5]],
        outlets=[[], ["GRAND QUILLON", "Café", "Café", None]] * 6 + ["Café"],
        brands=[["alpha"], ["beta", "alpha", "beta"]] * 6 + [[], [1]],
        categories=[[], [], ["Drinks", ""]],
        products=[[], None, ["plum tea", "AÇAÍ"]],
        discounts=[[], ["Member 10%"]],
    )
    payload = json.dumps(fields)
    return _generate_row(
        random,
        change_id=[change_id],
        campaign_id=[f"c{index}" for index in range(25)],
        change_kind=["save"] * 8 + ["delete", "SAVE"],
        changed_at=[datetime(2024, 11, day) for day in range(1, 30)],
        payload=[payload] * 20
        + [payload[:-9], payload + "}", f"[{payload}]", "null", None],
    )


def _generate_journal_file(random: Random, file_no: int) -> list[dict]:
    """Generate journal rows numbered from just below a block boundary, with occasional gaps."""
    values = [0, 1, 2, 7.5, 12, -3, "$1,200.50", "1.2.3", "-", "", "5 off"]
    headers = [
        "2025-01-02 9:05:00",
        " 01/02/2025",
        "2025-02-30",
        "t004",
        "xT0012",
        "T002",
        "123",
        456,
        "",
        None,
    ]
    row_templates = [
        {
            "A": ["2001-A1", "3001-A01 copy", "41-T0001", " 2001-A1"],
            "B": headers,
            "D": headers,
        },
        {"A": headers, "B": headers},
        {
            "C": ["Service charge (GST)"],
            "E": ["10%", "x2", "$2", 0],
            "H": values,
            "I": [0, "", 3],
        },
        {"C": ["gst 9%"], "I": values},
        {
            "C": ["VISA: -1,052.16", " cash ", "Nets no. 4", "CASH"],
            "E": values,
            "I": values,
        },
        {"G": ["Rcp. Amount"], "H": values, "I": values, "B": ["", "", "wastage"]},
        {"B": [" void", "avoid", "", "", "xTranVoid"], "F": ["", "", "", " Term T001"]},
        {
            "A": ["1", "01", "002", "2", "T_3", "9", "000", "1\n", "é"],
            "C": [
                "Bowl",
                "Bowl",
                " Tea",
                "$Disc 5",
                "Staff bowl",
                "Cashew",
                "Tungsten",
                "Stock",
            ],
            "F": values,
            "I": values,
            "J": values,
            "R": ["", "", "", "", 0, "0", 1],
        },
    ]
    file_info = {
        "file_path": f"journal/{file_no}.xlsx",
        "load_date": random.choice(WEEKS),
    }
    n_columns = random.choice([18, 18, 18, 10, 9])
    row_no = BLOCK_ROWS - 20
    rows = []
    for template in random.choices(
        row_templates, [3, 2, 2, 1, 3 * bool(file_no), 1, 1, 10], k=250
    ):
        row = _generate_row(random, **template)
        cells = [row.get(column, "") for column in "ABCDEFGHIJKLMNOPQR"[:n_columns]]
        row_no += random.choice([1, 1, 1, 1, 2])
        cell_texts = [None if cell is None else str(cell) for cell in cells]
        is_number = [isinstance(cell, (int, float)) for cell in cells]
        rows.append(
            {**file_info, "row_no": row_no, "cells": cell_texts, "is_number": is_number}
        )
    return random.sample(rows, len(rows))


def _generate_stock_sheet(random: Random) -> list[dict]:
    rows = [["Sales Category", " stock no", None, "Min STOCK", "dept"]]
    for stock_no in ("1", " 1", "2", "002", "T_3", "", None):
        category = random.choice(
            ["dine-in", "DINE-IN ", "DELIVERY", "TAKEAWAY", "other"]
        )
        rows.append(
            [
                category,
                stock_no,
                "",
                "9",
                random.choice(["Takeaway bar", "Grill", None]),
            ]
        )
    rows.append(["DINE-IN", "short"])
    return [{"row_no": row_no, "cells": cells} for row_no, cells in enumerate(rows, 3)]


def _generate_outlet(random: Random, row_id: int) -> dict:
    return _generate_row(
        random,
        row_id=[row_id],
        outlet_code=CODES,
        full_name=NAMES,
        email=EMAILS,
        name_in_email=NAMES + ["Team"],
        address=ADDRESSES,
        brand=["Kiosk ", " ", None],
        aliases=[None, [], [" ", None], ["Old Quay"], ["quay", "é"]],
        name_pattern=[
            None,
            " ",
            "north.*diner||",
            "k.*k.*mall",
            "a.b|(mon",
            "Quay",
            "%|_",
            "q.*",
        ],
        store_code=["2001", " 3001", None],
    )


def _generate_setting(random: Random, row_id: int) -> dict:
    sheets = {
        "Suppliers": (
            SUPPLIERS + ["Nobody", " "],
            ["TO", "to ", "cc", "CC", "", None, "BCC"],
            EMAILS,
        ),
        "Delivery Schedule": (
            SUPPLIERS,
            CODES,
            ["mon, Tuesday,星期三,mon", "Thu/Fri", "Sun,", None],
        ),
        "Supplier Requirements": (
            SUPPLIERS,
            ["ab1，CD2\r\nEF3,,AB1", "X, ZZ9", None],
            [None],
        ),
        "Email Templates": (
            ["weekly", " weekly", "Weekly"],
            ["{Supplier}: {month_week} {other}", " "],
            ["{Month}/{week_no} $1 \\", None],
        ),
        "Notes": (SUPPLIERS, CODES, EMAILS),
    }
    sheet_name = random.choices(list(sheets), [5, 4, 2, 1, 1])[0]
    columns = _generate_row(
        random, **dict(zip(("col_a", "col_b", "col_c"), sheets[sheet_name]))
    )
    return {"row_id": row_id, "sheet_name": sheet_name, **columns}


def _grid_to_cells(
    random: Random, sheet_info: dict, grid: dict[tuple[int, int], object]
) -> list[dict]:
    fills = [None] * 25 + [
        "ffff00",
        "FFFFFF00",
        "FFC9C963",
        "FFC8FF00",
        "FFD966",
        "FFFFFFzz",
    ]
    return [
        {
            **sheet_info,
            "row_no": row_no,
            "col_no": col_no,
            "cell_text": value if isinstance(value, str) else None,
            "cell_number": float(value) if isinstance(value, (int, float)) else None,
            "cell_time": value if isinstance(value, datetime) else None,
            "fill_rgb": random.choice(fills),
        }
        for (row_no, col_no), value in grid.items()
    ]


def _random_order_workbook(random: Random, file_no: int) -> list[dict]:
    file_name = random.choice(
        ["AB1_order.v2.xlsx", " ab1 _x.xlsx", "CD2.final.xlsx", "EF3"]
    )
    file_info = _generate_row(
        random,
        file_path=[f"in_box/{file_no}/{file_name}"],
        content_id=[f"w{file_no % 40}"],
        folder=["weekly", "weekly", "late", "amendment"],
        week_start=WEEKS,
        saved_at=[datetime(2024, 12, 18), datetime(2024, 12, 19)],
    )
    cells = []
    for sheet_no, sheet_name in enumerate(random.sample(SUPPLIERS, 3), 1):
        sheet_info = {
            "sheet_name": sheet_name,
            "sheet_no": sheet_no,
            "is_visible": random.random() < 0.9,
        }
        cells += _grid_to_cells(
            random,
            {**file_info, **sheet_info},
            _random_order_grid(random, file_info["week_start"]),
        )
    return cells


def _random_order_grid(
    random: Random, week_start: date
) -> dict[tuple[int, int], object]:
    def random_date() -> object:
        day = week_start + timedelta(days=random.randint(-1, 8))
        date_strings = [f"{day.day}-{day:%b}", f" {day:%d-%b}".upper(), f"{day:%d-%B}"]
        return random.choice(
            [
                datetime.combine(day, time(8)),
                (day - SERIAL_EPOCH).days + 0.5,
                *date_strings,
            ]
        )

    outlet_labels = (
        NAMES
        + CODES
        + ["Team (MON,WED,FRI,SAT) ", "mall, north", "the old quay", "é-9x!", "??"]
    )
    grid = {
        (5, 6): random.choice(outlet_labels),
        (6, 6): random.choice(ADDRESSES),
        (8, 6): random.choice(
            [random_date(), random_date(), " 2024-12-31", "1-JAN-2025", 0.5, "", None]
        ),
    }
    product_labels = [
        "Rice",
        "Rice",
        "Rice ",
        "Oil",
        "Salt",
        "Sub-Total",
        " =A1",
        " ",
        None,
        5,
    ]
    quantities = [
        None,
        None,
        None,
        0,
        3,
        2.7,
        -0.5,
        -2,
        " 1.5",
        "+4",
        "4.",
        "1e3",
        "2 kg",
    ]
    row_no = random.choice([9, 9, 9, 25, 145, BLOCK_ROWS - 4])
    for row_type in [
        "days",
        "dates",
        *random.choices(["days", "dates", "product"], [1, 1, 7], k=9),
    ]:
        row_no += random.choice([1] * 30 + [2, 28, 48, 98])
        if row_type == "days":
            row = [None] * 4 + random.choices(
                [*SHORT_WEEKDAYS, " Mon", "Mon", "mon"], k=8
            )
        elif row_type == "dates":
            header = random.choice(
                ["Description", "item DESCRIPTION", "=description", "Date"]
            )
            row = [header, None, None, None, *(random_date() for _ in range(8))]
        else:
            unit = random.choice(["kg", "kg", " ", "TOTAL", "No. of cartons"])
            row = [
                random.choice(product_labels),
                random.choice(["米", "", None]),
                None,
                unit,
            ]
            row += random.choices([*quantities, random_date()], k=random.choice([0, 8]))
        grid |= {
            (row_no, col_no): value
            for col_no, value in enumerate(row, 2)
            if value is not None
        }
    return grid


def _random_supplies_workbook(random: Random, file_no: int) -> list[dict]:
    column_choices = [
        ["Dine-In", "Kiosk", "Premium", "kiosk", ""],
        ["Quay", "Quay", " ", 5],
        ["AB1", "AB1 ", "CD2", "EF3", "Gone"],
        NAMES,
        ADDRESSES,
        ["Mon/ thurs", "SUNDAY", "x/", 45660.9, -3.5, datetime(2025, 1, 1), None],
    ]
    values = [None, 0, 1, 1, 2, -1, 50, " 1.5", "80", "n/a"]
    grids = {
        "Data": {
            (row_no, col_no): random.choice(choices)
            for row_no in range(1, 9 if file_no else 2)
            for col_no, choices in enumerate(column_choices, 2)
        }
    }
    for outlet in ("AB1", "CD2", "EF3"):
        row_numbers = (3, 4, 5, 37, 38, 41, 43, 47, 48, 64, 65)
        grids[outlet] = {(row_no, 12): random.choice(values) for row_no in row_numbers}
    for supplier in ("Tovrin", "Quelbo", "Ulmara"):
        grids[supplier] = {
            (row_no, 4): random.choice(values) for row_no in range(11, 46)
        }
    file_info = {
        "file_path": f"supplies/{file_no}.xlsx",
        "folder": "supplies",
        "week_start": WEEKS[1],
        "saved_at": random.choice([datetime(2024, 12, 31, 23), datetime(2025, 1, 1)]),
    }
    sheets = (
        _grid_to_cells(
            random,
            {**file_info, "sheet_name": name, "sheet_no": n, "is_visible": n > 2},
            grid,
        )
        for n, (name, grid) in enumerate(grids.items(), 1)
    )
    return [cell for sheet in sheets for cell in sheet]


def _random_message(random: Random, message_id: int) -> dict:
    file_names = [
        "order.XLSX",
        "Order Form.xls",
        "Amendment.xlsx",
        "adment.pdf",
        "ordering",
        "a.xlsx\n",
        None,
    ]
    attachments = [
        _generate_row(
            random, name=file_names, content_id=[f"w{n}" for n in range(45)] + [None]
        )
        for _ in range(random.randint(0, 3))
    ]
    lines = [
        "1. Acme",
        " 2.acme (two boxes) UPDATE",
        "3. B.O.",
        "4.　",
        "5) Bo",
        "6. Dairy",
        "7. me",
        "8. (Acme)",
        "9.upupdatedate",
        "",
        "Hello",
        "Many THANKS",
        "此致",
    ]
    body = "".join(
        line + random.choice(["\n", "\r", "\r\n"]) for line in random.sample(lines, 5)
    )
    timestamps = [
        datetime(2024, 12, day, hour) for day in range(12, 30) for hour in (0, 23)
    ]
    return _generate_row(
        random,
        message_id=[message_id],
        sender_email=EMAILS + ["stranger@mail.example"],
        sender_name=NAMES + ["team", "Jo (Diner North Mall)"],
        subject=["Weekly order", "ORDERING", "amended order", "hello", None],
        body=[body] * 9 + [None],
        received=timestamps + [None],
        attachments=[attachments] * 8 + [None, [None, *attachments]],
    )
