"""Parse a delivered file into rows of untyped cells. This runs on executors; Spark casts the values afterwards.

Spark has no XLSX source, and its CSV source can neither read a binary column nor handle a column order
that varies between files. Files are validated on open, so a corrupt file fails before yielding any rows
and the rows of a valid file can be streamed as they are read.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.csv

# Cell kinds. DATE is a numeric cell with a date or time format.
TEXT, NUMBER, DATE, OTHER = "t", "n", "d", "o"

# The IDs of the built-in date and time formats in the OOXML standard.
_BUILT_IN_DATE_FORMAT_IDS = {
    str(format_id)
    for span in ((14, 23), (27, 37), (45, 48), (50, 59))
    for format_id in range(*span)
}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')

# Maps column position to (kind, text) for the non-empty cells of a row.
Cells = dict[int, tuple[str, str]]

# All exceptions that opening a corrupt or mislabelled file can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_csv_records(content: bytes) -> pa.ListArray:
    """Parse a UTF-8 CSV file into a list of fields per record, header first, skipping blank lines.

    Parsing is columnar. Only records whose field count differs from the header's are parsed individually.
    """
    content.decode("utf-8")
    csv.field_size_limit(2**31 - 1)
    header = next(
        filter(
            None,
            csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")),
        ),
        [],
    )
    if not header:
        return pa.array([[]], pa.list_(pa.string()))
    names = list(map(str, range(len(header))))
    ragged_rows = {}

    def handle_invalid_row(row: pyarrow.csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = next(
            csv.reader(io.StringIO(row.text, newline=""))
        )
        return "skip"

    table = pyarrow.csv.read_csv(
        pa.py_buffer(content),
        pyarrow.csv.ReadOptions(
            use_threads=False, block_size=len(content) + 1, column_names=names
        ),
        pyarrow.csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        pyarrow.csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()), check_utf8=False
        ),
    )
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(len(header), len(table)).T.ravel()
    )
    records = pa.ListArray.from_arrays(
        np.arange(len(table) + 1, dtype=np.int32) * len(header), row_major
    )
    if not ragged_rows:
        return records
    row_indices = np.append(
        np.delete(np.arange(len(records) + len(ragged_rows)), list(ragged_rows)),
        list(ragged_rows),
    )
    return pa.concat_arrays(
        [records, pa.array(ragged_rows.values(), records.type)]
    ).take(np.argsort(row_indices))


class Workbook:
    """Reader for the cell values of an XLSX file. ``sheets`` maps sheet names to archive members, in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = self._parse("xl/_rels/workbook.xml.rels")
        members = {
            rel.get("Id"): posixpath.join("/xl", rel.attrib["Target"])[1:]
            for rel in relationships
        }
        book = self._parse("xl/workbook.xml")
        self.sheets = {
            sheet.get("name"): members[rel_id]
            for sheet in book.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        if not self.sheets:
            raise ValueError("it has no sheets")
        for member in self.sheets.values():
            expat.ParserCreate(namespace_separator="}").ParseFile(
                self._archive.open(member)
            )
        self.counts_from_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.iterfind("{*}workbookPr")
        )
        self._strings = {
            str(index): _join_text_runs(item)
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            for index, item in enumerate(self._parse(members[rel.get("Id")]))
        }
        self._date_styles = {
            style
            for rel in relationships
            if rel.get("Type", "").endswith("/styles")
            for style in _date_styles(self._parse(members[rel.get("Id")]))
        }

    def rows(self, sheet: str) -> Iterator[tuple[int, Cells]]:
        """Yield ``(row_no, cells)`` for each row stored in ``sheet``."""
        row_no = 0
        for _, element in ElementTree.iterparse(self._archive.open(self.sheets[sheet])):
            if element.tag.endswith("}row"):
                row_ref = element.get("r", "")
                row_no = (
                    int(row_ref) if re.fullmatch("[0-9]{1,9}", row_ref) else row_no + 1
                )
                cells, position = {}, 0
                for cell in element:
                    position = _column_number(cell.get("r", "")) or position + 1
                    kind, text = self._value(
                        cell, namespace=element.tag.removesuffix("row")
                    )
                    if text:
                        cells[position] = kind, text
                yield row_no, cells
                element.clear()

    def _value(self, cell: ElementTree.Element, namespace: str) -> tuple[str, str]:
        raw_value = cell.findtext(f"{namespace}v", "")
        match cell.get("t", "n"):
            case "n":
                return (
                    DATE if cell.get("s", "0") in self._date_styles else NUMBER
                ), raw_value
            case "s" if raw_value in self._strings:
                return TEXT, self._strings[raw_value]
            case "inlineStr":
                return TEXT, "".join(map(_join_text_runs, cell))
            case "str":
                return TEXT, raw_value
            case "e":
                return OTHER, ""
        return OTHER, raw_value

    def _parse(self, member: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(member))


def _date_styles(styles: ElementTree.Element) -> list[str]:
    """Return the indices of the cell styles that have a date or time format."""
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMAT_IDS, True) | {
        custom.get("numFmtId"): re.search(
            "[dmyhs]", _FORMAT_LITERAL.sub("", custom.get("formatCode", "")).lower()
        )
        for custom in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return [
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    ]


def _join_text_runs(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address (28 for ``AB7``), or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
