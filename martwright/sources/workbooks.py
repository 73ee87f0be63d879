"""Read a named sheet from a directory of Excel workbooks, parsing them on the executors.

Stored cell values are read. Numbers with a date or time format are converted to datetimes, to the nearest second.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.schemas import conform_to_schema, text_schema

# Pickle the parsing functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000
_ESCAPED_CHARACTER_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

# Element names in SpreadsheetML, the XML format used by workbooks.
_MAIN_NAMESPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_SHEET = f"{_MAIN_NAMESPACE}sheet"
_ROW = f"{_MAIN_NAMESPACE}row"
_VALUE = f"{_MAIN_NAMESPACE}v"
_SHARED_TEXT = f"{_MAIN_NAMESPACE}si"
_INLINE_TEXT = f"{_MAIN_NAMESPACE}is"
_RUN = f"{_MAIN_NAMESPACE}r"
_TEXT = f"{_MAIN_NAMESPACE}t"

# IDs of the built-in ECMA-376 date and time formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Matches quoted text, escaped and padding characters, and bracketed colours, locales or conditions in a format code.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ELAPSED_TIME_PATTERN = re.compile(r"\[(h+|m+|s+)\]")


def read_workbooks(
    spark: SparkSession, directory: str, sheet_name: str, schema: StructType
) -> DataFrame:
    """Read ``sheet_name`` from every ``.xlsx`` file, matching the columns of ``schema`` by header.

    Empty cells and missing columns are null, and empty rows are skipped. A workbook
    without the sheet raises an error.
    """
    column_names = schema.names

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                records = _iter_sheet_records(
                    path.as_py(), content.as_py(), sheet_name, column_names
                )
                while chunk := list(itertools.islice(records, _BATCH_ROWS)):
                    columns = [
                        pa.array(values, pa.string())
                        for values in zip(*chunk, strict=True)
                    ]
                    yield pa.record_batch(columns, names=column_names)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(directory)
    )
    return conform_to_schema(
        files_df.select("path", "content").mapInArrow(
            parse_workbooks, text_schema(column_names)
        ),
        schema,
    )


def _iter_sheet_records(
    path: str, content: bytes, sheet_name: str, column_names: Sequence[str]
) -> Iterator[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        part = _get_sheet_parts(workbook).get(sheet_name)
        if part is None:
            raise ValueError(f"{path} has no sheet named {sheet_name!r}")
        rows = _iter_non_empty_rows(workbook, part)
        letter_by_header = {header: letter for letter, header in next(rows, {}).items()}
        column_letters = [letter_by_header.get(name) for name in column_names]
        for cells in rows:
            yield [cells.get(letter) for letter in column_letters]


def _get_sheet_parts(workbook: zipfile.ZipFile) -> dict[str, str]:
    """Map each sheet name to its path in the archive."""
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    parts_by_id = {
        rel.get("Id"): posixpath.join("xl", rel.get("Target")).lstrip("/")
        for rel in relationships
    }
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iter(_SHEET)
    return {
        sheet.get("name"): parts_by_id[rel_id]
        for sheet in sheets
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }


def _iter_non_empty_rows(
    workbook: zipfile.ZipFile, part: str
) -> Iterator[dict[str, str]]:
    """Yield the non-empty cells of each row, keyed by column letter."""
    read_cell = _make_cell_reader(workbook)
    for row in _iter_elements(workbook, part, _ROW):
        cells, letter = {}, ""
        for cell in row:
            letter = cell.get("r", "").rstrip("0123456789") or _next_column_letter(
                letter
            )
            if value := read_cell(cell):
                cells[letter] = value
        if cells:
            yield cells


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream elements with the given tag to avoid loading a large sheet's full XML tree into memory."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _make_cell_reader(
    workbook: zipfile.ZipFile,
) -> Callable[[ElementTree.Element], str | None]:
    """Return a function that reads a cell as a string using the workbook's shared strings, styles and date system."""
    members, shared_strings = workbook.namelist(), []
    if "xl/sharedStrings.xml" in members:
        shared_strings = [
            _text(item)
            for item in _iter_elements(workbook, "xl/sharedStrings.xml", _SHARED_TEXT)
        ]
    date_style_ids = (
        _get_date_style_ids(ElementTree.fromstring(workbook.read("xl/styles.xml")))
        if "xl/styles.xml" in members
        else ()
    )
    properties = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iter(
        f"{_MAIN_NAMESPACE}workbookPr"
    )
    uses_1904_epoch = any(
        element.get("date1904") in ("1", "true") for element in properties
    )

    def read_cell(cell: ElementTree.Element) -> str | None:
        if (inline_string := cell.find(_INLINE_TEXT)) is not None:
            return _text(inline_string)
        raw_value = cell.findtext(_VALUE)
        cell_type = cell.get("t", "n")
        if raw_value and cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell_type == "n" and cell.get("s", "0") in date_style_ids:
            return _serial_date_to_iso(float(raw_value), uses_1904_epoch) or raw_value
        return raw_value

    return read_cell


def _get_date_style_ids(styles: ElementTree.Element) -> set[str]:
    """Return the IDs of cell styles with a date or time-of-day format."""
    format_codes = {
        int(num_fmt.get("numFmtId")): num_fmt.get("formatCode").lower()
        for num_fmt in styles.iter(f"{_MAIN_NAMESPACE}numFmt")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id not in format_codes:
            return format_id in _DATE_FORMAT_IDS
        code = format_codes[format_id]
        return not _ELAPSED_TIME_PATTERN.search(code) and bool(
            set("ymdhs") & set(_FORMAT_LITERAL_PATTERN.sub("", code))
        )

    cell_styles = styles.iterfind(f"{_MAIN_NAMESPACE}cellXfs/{_MAIN_NAMESPACE}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date_format(int(style.get("numFmtId", 0)))
    }


def _serial_date_to_iso(days: float, uses_1904_epoch: bool) -> str | None:
    """Convert an Excel serial date to an ISO string, omitting the time at midnight. Return None if out of range."""
    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if uses_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return (
            (epoch + timedelta(seconds=round(days * 86_400)))
            .isoformat(" ")
            .removesuffix(" 00:00:00")
        )
    except OverflowError:
        return None


def _text(element: ElementTree.Element) -> str:
    """Return an element's plain text or concatenated rich text runs, excluding phonetic hints."""
    text = element.findtext(_TEXT) or "".join(
        run.findtext(_TEXT, "") for run in element.findall(_RUN)
    )
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _next_column_letter(letter: str) -> str:
    """Return the column letter after ``letter``, for workbooks that omit cell references."""
    if not letter:
        return "A"
    if letter[-1] == "Z":
        return _next_column_letter(letter[:-1]) + "A"
    return letter[:-1] + chr(ord(letter[-1]) + 1)
