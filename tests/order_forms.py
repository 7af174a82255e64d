"""Test helpers that build order forms as cell table rows or workbooks."""

from datetime import date

from tests.helpers import NOON
from tests.workbook_builder import build_sheet_xml, build_workbook

WEEK_START = date(2025, 1, 6)


def make_sheet_cells(path, sheet_name, grid, fill=None, saved_at=NOON, week=WEEK_START):
    """Build a sheet's cell table rows from a mapping of (row, column) to text or number."""
    file_metadata = (path, path, path.split("/")[0], week, saved_at)
    return [
        (
            *file_metadata,
            sheet_name,
            1,
            True,
            *position,
            *((value, None) if isinstance(value, str) else (None, value)),
        )
        + (None, fill)
        for position, value in grid.items()
    ]


def make_order_grid(products=("Rice",), outlet="Diner North", week=WEEK_START):
    """Build the cell grid of an order for the Monday of ``week``.

    Each product has quantity 2 unless ``products`` is a dict of product to quantity.
    """
    grid = {(5, 6): outlet, (6, 6): "1 High St", (8, 6): str(week)}
    grid |= {(10, 6): "Mon", (10, 7): "Tue", (10, 8): "Wed"}
    grid |= {(11, 2): "Description", (11, 6): f"{week.day}-{week:%b}"}
    quantities = (
        products if isinstance(products, dict) else dict.fromkeys(products, 2.0)
    )
    for row_no, (product, quantity) in enumerate(quantities.items(), 12):
        grid |= {(row_no, 2): product, (row_no, 6): quantity}
    return grid


def form(
    path,
    supplier="Acme",
    products=("Rice",),
    outlet="Diner North",
    fill=None,
    week=WEEK_START,
):
    """Return the cell table rows for an order built by :func:`make_order_grid`."""
    return make_sheet_cells(
        path, supplier, make_order_grid(products, outlet, week), fill, week=week
    )


def build_order_workbook(products):
    """Build a workbook with one order sheet for Acme using :func:`make_order_grid`."""
    grid = make_order_grid(products)
    rows = [[grid.get((row, column)) for column in range(1, 9)] for row in range(1, 20)]
    return build_workbook({"Acme": build_sheet_xml(rows)})
