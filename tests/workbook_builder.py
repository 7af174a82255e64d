"""Helpers for building minimal XLSX workbooks as test data."""

import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZipFile

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
QUOTED_LETTERS = 3
YELLOW = 4
STYLES_XML = f"""<styleSheet {SPREADSHEET_XMLNS}>
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\-mmm"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/>
    </numFmts>
    <fills>
        <fill><patternFill patternType="gray125"><fgColor rgb="FF000000"/></patternFill></fill>
        <fill><patternFill patternType="solid"><fgColor rgb="ffffff00"/></patternFill></fill>
    </fills>
    <cellXfs>
        <xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/><xf fillId="1"/>
    </cellXfs>
</styleSheet>"""


def build_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows of strings, numbers and datetimes to worksheet row XML.

    Cell references are omitted, and None produces a blank cell.
    """

    def build_cell_xml(value: object) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, datetime):
            serial_date = (value - datetime(1899, 12, 30)) / timedelta(days=1)
            return f'<c s="{BUILT_IN_DATE}"><v>{serial_date}</v></c>'
        return f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def build_workbook(
    sheets: Mapping[str, str], shared_strings_xml: str = "", hidden: Sequence[str] = ()
) -> bytes:
    """Build an XLSX workbook from a mapping of sheet names to row XML.

    Worksheet parts are numbered in reverse sheet order.
    """

    def build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    part_numbers = {
        name: len(sheets) - position for position, name in enumerate(sheets)
    }
    sheet_states = dict.fromkeys(hidden, "veryHidden")
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}" state="{sheet_states.get(name, "visible")}"/>'
        for name, n in part_numbers.items()
    )
    parts = {
        "_rels/.rels": build_relationships_xml(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("look", "styles", "styles.xml"),
            ("texts", "sharedStrings", "/xl/texts.xml"),
            *((f"s{n}", "worksheet", f"sheets/{n}.xml") for n in part_numbers.values()),
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/texts.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
    }
    for name, n in part_numbers.items():
        sheet_data_xml = f"<sheetData>{sheets[name]}</sheetData>"
        parts[f"xl/sheets/{n}.xml"] = (
            f"<worksheet {SPREADSHEET_XMLNS}>{sheet_data_xml}</worksheet>"
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()
