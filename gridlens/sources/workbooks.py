"""Spreadsheet workbooks (``.xlsx``) decoded on executors.

Spark has no Excel source.  Workbooks are read with the ``binaryFile`` source (one
row per file; hidden ``.`` and ``~$`` lock files are skipped), and their first sheet
is unpacked and parsed as a stream, one sheet row after the other.  So a task holds
the packed file, the workbook's shared texts and a few rows, however long the sheet is.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Generator, Iterator
from functools import cache
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.labels import file_name

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL, _VALUE = f"{_MAIN}c", f"{_MAIN}v"
# Sheets as nearly all programs write them: UTF-8, the main namespace as the default, no comments or sections of raw text.
_PLAIN_HEAD = re.compile(rb"""\s*(?:<\?xml version=["']1\.0["'](?: encoding=["'](?i:utf-8)["'])?(?: standalone=["']\w+["'])?\s*\?>)?\s*<worksheet\b[^>]*? xmlns=["']%s["'][^!]*?<sheetData>""" % re.escape(_MAIN[1:-1].encode()))
_PLAIN_ROW = re.compile(r'<row r="([0-9]+)"(?: (?!xmlns)[\w:]+="[^"<&]*")*>')
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?:(?: t="(s|n|str|b|e)")?(?:/>|><v>([^<&\x00-\x1f]+)</v></c>)'
    r'| t="inlineStr"><is><t(?: xml:space="preserve")?>([^<&\x00-\x1f]+)</t></is></c>)'
)
_READ = 1 << 18
#: Cells handed to Spark at a time.
_CHUNK = 50_000

CELL_SCHEMA = "file_path string, sheet_row int, column_index int, column_header string, value string"
_CELLS = pa.schema([("file_path", pa.string()), ("sheet_row", pa.int32()), ("column_index", pa.int32()), ("column_header", pa.string()), ("value", pa.string())])
_READINGS = pa.schema([
    ("market_id", pa.int64()), ("source_file", pa.string()), ("received", pa.int64()), ("sheet_row", pa.int32()),
    ("time_header", pa.string()), ("time_text", pa.string()), ("zone_header", pa.string()), ("value", pa.string()),
])


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet(z: zipfile.ZipFile) -> str:
    sheet = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(_REL) if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _elements(z: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """Each ``tag`` element of a part in turn; those before are forgotten."""
    with z.open(name) as part:
        tag, parents = _MAIN + tag, []
        for event, element in ET.iterparse(part, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == tag:
                yield element
                parents[-1].clear()


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _row_cells(row: ET.Element, shared: list[str]) -> dict[int, str | None]:
    column, cells = 0, {}
    for c in row.iter(_CELL):
        letters = c.get("r", "").rstrip("0123456789")
        column = _column_index(letters) if letters else column + 1
        kind, value = c.get("t"), c.findtext(_VALUE)
        cells[column] = _text(c) if kind == "inlineStr" else shared[int(value)] if kind == "s" and value is not None else value
    return cells


def _plain_rows(part: IO[bytes], shared: list[str]) -> Generator[tuple[int, dict[int, str | None]], None, int | None]:
    """The rows of a sheet as far as it is plain; returns how many those were, or None if they were all.

    Usual cells are told apart by a pattern, which is several times faster than an XML parser. Rows with anything else are parsed.
    """
    data = part.read(_READ)
    if not (head := _PLAIN_HEAD.match(data)):
        return 0
    data, done, number = data[head.end() :], 0, 0
    while True:
        *texts, data = data.split(b"</row>")
        for text in texts:
            if b"<!" in text:
                return done
            start, *found = _PLAIN_CELL.split(text.decode())
            tag = _PLAIN_ROW.fullmatch(start)
            if tag and found and not any(found[4::5]):
                number, kinds = int(tag[1]), found[1::5]
                values = [v if t is None else t for v, t in zip(found[2::5], found[3::5])]
                if "s" in kinds:
                    values = [shared[int(v)] if k == "s" and v is not None else v for k, v in zip(kinds, values)]
                done += 1
                yield number, dict(zip(map(_column_index, found[::5]), values))
                continue
            for row in ET.fromstring(head[0] + text + b"</row></sheetData></worksheet>").iter(f"{_MAIN}row"):
                number, done = int(row.get("r", number + 1)), done + 1
                yield number, _row_cells(row, shared)
        if not (more := part.read(_READ)):
            return None if data.lstrip().startswith(b"</sheetData>") else done
        data += more


def sheet_rows(data: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Each row of a workbook's first sheet: its number and its cells' texts by column number.

    Rows and cells without a reference follow the ones before them.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
        sheet, number = _first_sheet(z), 0
        with z.open(sheet) as part:
            done = yield from _plain_rows(part, shared)
        for i, row in enumerate(() if done is None else _elements(z, sheet, "row")):
            number = int(row.get("r", number + 1))
            if i >= done:
                yield number, _row_cells(row, shared)


def _batches(lines: Iterator[tuple[dict, dict[str, list]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cells of sheet rows in batches of a good size; a line is what its cells share and what differs between them, by column name."""
    columns: dict[str, list] = {name: [] for name in schema.names}
    for shared, cells in lines:
        n = len(next(iter(cells.values())))
        for name, value in shared.items():
            columns[name] += [value] * n
        for name, values in cells.items():
            columns[name] += values
        if len(columns[schema.names[0]]) >= _CHUNK:
            yield pa.record_batch(list(columns.values()), schema=schema)
            columns = {name: [] for name in schema.names}
    yield pa.record_batch(list(columns.values()), schema=schema)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The files of each batch in turn, unpacked one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _cells(path: str, content: bytes) -> Iterator[tuple[dict, dict[str, list]]]:
    header: dict[int, str | None] = {}
    for number, cells in sheet_rows(content):
        if number == 1:
            header = cells
        elif cells:
            yield {"file_path": path, "sheet_row": number}, {"column_index": [*cells], "column_header": [*map(header.get, cells)], "value": [*cells.values()]}


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The files under ``folder`` as ``path``, ``file_path`` (as in a file's metadata) and ``content``, but for hidden, lock and empty ones."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return files.where("length > 0").where(~hidden(F.col("path"))).select("path", F.col("_metadata.file_path").alias("file_path"), "content")


def hidden(path: F.Column) -> F.Column:
    """Whether a path names a hidden file or the lock of an open workbook."""
    return file_name(path).startswith(".") | file_name(path).startswith("~$")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cells of the first sheet of every file (``file_path, content``): file,
    sheet row (2 is the first data row), column number, the column's header and the cell
    text.  Row 1 is the header row."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _files(batches):
            yield from _batches(_cells(path, content), _CELLS)

    return files.select("file_path", "content").mapInArrow(decode, CELL_SCHEMA)


def _is_time(header: str | None) -> bool:
    return re.sub("[ _]", "", (header or "").strip()).lower() in ("hourend", "hourending")


def _readings(market: int, path: str, received: int, content: bytes) -> Iterator[tuple[dict, dict[str, list]]]:
    header: dict[int, str | None] = {}
    time, zones = 1, []
    for number, cells in sheet_rows(content):
        if number == 1:
            header = cells
            time = next((c for c in sorted(cells) if _is_time(cells[c])), min(cells, default=1))
            zones = [c for c in header if c != time]
        elif zones and any(text is not None for text in cells.values()):
            shared = {"market_id": market, "source_file": path, "received": received, "sheet_row": number, "time_header": header.get(time), "time_text": cells.get(time)}
            yield shared, {"zone_header": [header[c] for c in zones], "value": [*map(cells.get, zones)]}


def load_readings_from_workbooks(files: DataFrame) -> DataFrame:
    """Load readings of landed workbooks: a row for each sheet row and zone column, empty cells included.

    ``files`` has ``market_id, source_file, received_at`` and ``content``.  The time column is
    the one headed ``hour_end`` or ``hour_ending`` (any case, spaces or underscores), else the
    first.  Sheet rows without any value are left out.  Hidden and lock files are skipped.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _files(batches):
            yield from _batches(_readings(*file), _READINGS)

    named = files.where(~hidden(F.col("source_file"))).select("market_id", "source_file", F.unix_micros("received_at").alias("received"), "content")
    cells = named.mapInArrow(decode, "market_id bigint, source_file string, received bigint, sheet_row int, time_header string, time_text string, zone_header string, value string")
    return cells.withColumns({"received_at": F.timestamp_micros("received"), "load_mw": F.col("value").try_cast("double")}).drop("received", "value")
