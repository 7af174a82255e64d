"""Cell parser for ``.xlsx`` files. Spark has no Excel data source, so tasks call this per file."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

SERIAL_EPOCH = datetime(1899, 12, 30)
FIRST_SERIAL, LAST_SERIAL = (
    (bound - SERIAL_EPOCH).days for bound in (datetime.min, datetime.max)
)
# Built-in number format IDs for dates and times, including East Asian formats.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Format parts ignored in date detection: quoted and escaped text, padding, colors and conditions.
FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)

Style = tuple[bool, str | None]


def read_cells(content: bytes) -> Iterator[tuple]:
    """Yield every cell that has a value or a solid fill, or raise if the file is corrupt.

    A cell is ``(sheet_no, row_no, col_no, sheet_name, is_visible, text, number, time, fill)``.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _find_part(_read_relationships(archive, ""), "officeDocument")
        parts = _read_relationships(archive, workbook_path)
        shared_strings = list(
            map(
                _extract_rich_text,
                _parse_xml_part(archive, _find_part(parts, "sharedStrings")),
            )
        )
        styles = _parse_styles(_parse_xml_part(archive, _find_part(parts, "styles")))
        for sheet_no, sheet in enumerate(
            _parse_xml_part(archive, workbook_path).iterfind("{*}sheets/*"), 1
        ):
            rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
            sheet_metadata = (
                sheet.get("name"),
                sheet.get("state", "visible") == "visible",
            )
            with archive.open(parts[rel_id][1]) as stream:
                for row_no, col_no, cell in _iter_cells(stream):
                    is_date, fill = styles.get(int(cell.get("s", 0)), (False, None))
                    cell_fields = (
                        *_parse_cell_value(cell, shared_strings, is_date),
                        fill,
                    )
                    if any(field is not None for field in cell_fields):
                        yield (sheet_no, row_no, col_no, *sheet_metadata, *cell_fields)


def _parse_xml_part(archive: ZipFile, path: str | None) -> Element:
    return ElementTree.fromstring(archive.read(path)) if path else Element("absent")


def _read_relationships(
    archive: ZipFile, source_part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``source_part`` to its type and target path."""
    directory, name = posixpath.split(source_part)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(directory, rel.get("Target"))).lstrip(
                "/"
            ),
        )
        for rel in _parse_xml_part(
            archive, posixpath.join(directory, "_rels", f"{name}.rels")
        )
    }


def _find_part(parts: dict[str, tuple[str, str]], part_type: str) -> str | None:
    return next(
        (path for rel_type, path in parts.values() if rel_type == part_type), None
    )


def _extract_rich_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _parse_styles(stylesheet: Element) -> dict[int, Style]:
    """Map each cell style ID to its date format flag and solid fill color."""
    is_date_by_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for num_fmt in stylesheet.iterfind("{*}numFmts/*"):
        codes = FORMAT_LITERALS.sub("", num_fmt.get("formatCode", ""))
        is_date_by_format[int(num_fmt.get("numFmtId"))] = not set(
            codes.lower()
        ).isdisjoint("dmyhs")
    fill_colors = {}
    for fill_id, fill in enumerate(stylesheet.iterfind("{*}fills/*")):
        for color in fill.iterfind("{*}patternFill[@patternType='solid']/{*}fgColor"):
            fill_colors[fill_id] = color.get("rgb")
    return {
        style_id: (
            is_date_by_format.get(int(style.get("numFmtId", 0)), False),
            fill_colors.get(int(style.get("fillId", 0))),
        )
        for style_id, style in enumerate(stylesheet.iterfind("{*}cellXfs/*"))
    }


def _iter_cells(stream: io.IOBase) -> Iterator[tuple[int, int, Element]]:
    """Stream a sheet's cells. A row or cell without a reference takes the next position."""
    row_no = 0
    for _, row in ElementTree.iterparse(stream):
        if not row.tag.endswith("}row"):
            continue
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.iterfind("{*}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            ref_col_no = sum(
                (ord(letter) - 64) * 26**n for n, letter in enumerate(letters[::-1])
            )
            col_no = ref_col_no or col_no + 1
            yield row_no, col_no, cell
        row.clear()


def _parse_cell_value(cell: Element, shared_strings: list[str], is_date: bool) -> tuple:
    """Return ``(text, number, time)`` with at most one set. Formulas use their cached value."""
    namespace = cell.tag[:-1]
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline = cell.find(f"{namespace}is")
        return None if inline is None else _extract_rich_text(inline), None, None
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value:
        return raw_value if cell_type == "str" else None, None, None
    if cell_type == "s":
        return shared_strings[int(raw_value)], None, None
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE", None, None
    if cell_type == "d":
        return None, None, datetime.fromisoformat(raw_value).replace(tzinfo=None)
    if cell_type != "n":
        return raw_value, None, None
    number = float(raw_value)
    if is_date and FIRST_SERIAL <= number <= LAST_SERIAL:
        return None, None, SERIAL_EPOCH + timedelta(seconds=round(number * 86_400))
    return None, number, None
