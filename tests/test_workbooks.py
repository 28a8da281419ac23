"""Workbooks made up for the tests."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from gridlens.functions.labels import folder_value
from gridlens.plans.files import load_table_from_workbooks
from gridlens.sources import workbooks
from gridlens.sources.workbooks import decode_workbooks, load_readings_from_workbooks, sheet_rows, workbook_files

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows, shared=""):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f"<workbook {MAIN}><sheets><sheet name='Load' sheetId='1'/></sheets></workbook>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
    return data.getvalue()


def text(value):
    return f"<c t='inlineStr'><is><t>{value}</t></is></c>"


HEADER = f"<row r='1'>{text('Zone A')}{text('HOUR_ENDING')}{text('TOTAL')}</row>"
SHEET = HEADER + f"""
    <row r='3'><c r='A3'><v>1.5</v></c><c r='B3' t='s'><v>1</v></c></row>
    <row>{text('x')}<c/><c><v>-2</v></c></row>
    <row r='9'><c r='B9'/></row>"""
SHARED = "<si><t>no</t></si><si><r><t>01/02/2020 </t></r><r><t>03:00</t></r></si>"


def test_cells_with_and_without_references():
    assert list(sheet_rows(workbook(SHEET, SHARED))) == [
        (1, {1: "Zone A", 2: "HOUR_ENDING", 3: "TOTAL"}),
        (3, {1: "1.5", 2: "01/02/2020 03:00"}),
        (4, {1: "x", 2: None, 3: "-2"}),
        (9, {2: None}),
    ]


def test_memory_does_not_grow_with_the_sheet():
    def peak(n):
        data = workbook("".join(f"<row r='{i}'>{text('x' * 50) * 10}</row>" for i in range(1, n)))
        tracemalloc.start()
        assert sum(1 for _ in sheet_rows(data)) == n - 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(8000) < 1.5 * peak(2000)


def test_readings_hold_empty_cells_and_skip_empty_rows(spark):
    received = dt.datetime(2021, 1, 1)
    files = [(1, "load/a_2020.xlsx", received, workbook(SHEET, SHARED)), (1, "load/~$a_2020.xlsx", received, b""), (1, "load/.a", received, b"")]
    files = spark.createDataFrame(files, "market_id bigint, source_file string, received_at timestamp, content binary")
    found = load_readings_from_workbooks(files).select("sheet_row", "time_header", "time_text", "zone_header", "load_mw", "received_at").collect()
    assert sorted(map(tuple, found), key=str) == [
        (3, "HOUR_ENDING", "01/02/2020 03:00", "TOTAL", None, received), (3, "HOUR_ENDING", "01/02/2020 03:00", "Zone A", 1.5, received),
        (4, "HOUR_ENDING", None, "TOTAL", -2.0, received), (4, "HOUR_ENDING", None, "Zone A", None, received),
    ]


def land(folder, name, received, data):
    place = folder / "market_id=1" / f"source_file=load%2F{name}" / f"received_at={received}"
    place.mkdir(parents=True)
    (place / "part.xlsx").write_bytes(data)


def test_later_empty_cells_replace_values(spark, tmp_path):
    markets = spark.createDataFrame([(1, "MKT")], "market_id bigint, market_code string")
    time = text("01/02/2020 03:00")
    land(tmp_path, "a_2020.xlsx", 1, workbook(HEADER + f"<row r='2'><c><v>7</v></c>{time}<c><v>8</v></c></row>"))
    land(tmp_path, "a_2020_rev1.xlsx", 2, workbook(HEADER + f"<row r='2'><c/>{time}<c><v>9</v></c></row>"))
    land(tmp_path, "~$b.xlsx", 2, b"lock")
    found = load_table_from_workbooks(spark, str(tmp_path), markets)
    assert [tuple(r) for r in found.collect()] == [(1, dt.datetime(2020, 1, 2, 3), 2020, 1, 2, 3, "TOTAL", 9.0)]
    land(tmp_path, "yearless.xlsx", 3, workbook(HEADER))
    with pytest.raises(Exception, match="no year"):
        load_table_from_workbooks(spark, str(tmp_path), markets)


def test_files_keep_what_their_folders_say(spark, tmp_path):
    spark.createDataFrame([("a/b+c%d é:1", "x")], "name string, value string").write.partitionBy("name").text(f"{tmp_path}/t")
    files = workbook_files(spark, f"{tmp_path}/t", "*")
    assert files.select(folder_value("file_path", "name"), folder_value("file_path", "other")).first() == ("a/b+c%d é:1", None)


def test_decoded_cells_have_their_headers(spark):
    files = spark.createDataFrame([("f", workbook(SHEET, SHARED))], "file_path string, content binary")
    assert decode_workbooks(files).where(F.col("sheet_row") == 3).collect() == [("f", 3, 1, "Zone A", "1.5"), ("f", 3, 2, "HOUR_ENDING", "01/02/2020 03:00")]


def test_usual_and_unusual_rows_of_one_sheet(monkeypatch):
    usual = '<row r="2" spans="1:3"><c r="A2" s="1" t="inlineStr"><is><t>a b</t></is></c><c r="B2"/><c r="C2"><v>1.5</v></c></row>'
    shared = '<row r="3"><c r="A3" t="s"><v>0</v></c></row>'
    unusual = '<row r="4"/><row><c r="B5" t="inlineStr"><is><t>x &lt; y</t></is></c><c><v>2</v></c></row>'
    rows = [(2, {1: "a b", 2: None, 3: "1.5"}), (3, {1: "no"}), (4, {}), (5, {2: "x < y", 3: "2"})]
    odd = '<!-- </row> --><row r="7"><c r="A7"><v>7</v></c></row><row r="8"/>'
    for size in (400, 1 << 18):
        monkeypatch.setattr(workbooks, "_READ", size)
        assert list(sheet_rows(workbook(usual + shared + unusual, SHARED))) == rows
        assert list(sheet_rows(workbook(usual + shared + unusual + odd, SHARED))) == [*rows, (7, {1: "7"}), (8, {})]


def test_usual_rows_are_not_built_as_elements(monkeypatch):
    data = workbook('<row r="1"><c r="A1"><v>1</v></c></row>' * 3)
    monkeypatch.setattr(workbooks, "_row_cells", None)
    assert len(list(sheet_rows(data))) == 3
