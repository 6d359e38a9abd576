"""Build minimal XLSX files for tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 and 2 are date formats; style 3 is a number format with a "days" suffix.
_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


class RawCell(str):
    """The attributes and content of a cell element, as XML."""


def build_workbook(
    sheets: dict[str, list[list]], shared_strings: bool = True, date1904: bool = False
) -> bytes:
    """Serialize ``sheets`` to XLSX, omitting None cells. Worksheet files are numbered in reverse tab order."""
    string_items = []
    members = {}
    relationships = []
    sheet_elements = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        string_items.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_items) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(f"{'A' * (i // 26)}{chr(ord('A') + i % 26)}{row_no}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    for sheet_index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        body = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        members[f"xl/{target}"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        relationships.append(
            f'<Relationship Id="t{sheet_index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
        )
        sheet_elements.append(f'<sheet name="{name}" r:id="t{sheet_index}"/>')
    if shared_strings:
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_MAIN_NS}">{"".join(string_items)}</sst>'
        )
        relationships.append(
            f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        )
    members["xl/styles.xml"] = _STYLES_XML
    relationships.append(
        f'<Relationship Id="f" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
        f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
