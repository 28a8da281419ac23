"""CSV files with metadata lines before the header (all contents are made up)."""

import csv
import random

import pytest

from gridlens.sources.preamble_csv import read_preamble_csv

PREAMBLE = "title\nsource, with comma\n\nunits: MWh\n"


def read(spark, path):
    return {r["line"]: r for r in read_preamble_csv(spark, str(path)).collect()}


def test_wide_files_keep_all_columns(spark, tmp_path):
    names, values = [f"c{i}" for i in range(300)], [str(i) for i in range(300)]
    (tmp_path / "wide.csv").write_text(PREAMBLE + ",".join(names) + "\n" + ",".join(values) + "\n")
    row = read(spark, tmp_path)[1]
    assert row["header"] == names and row["fields"] == values


def test_blank_names_quotes_and_short_lines(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(PREAMBLE + 'Day,,Price,\n,x,"1,5",\n\n"say ""hi""",y\n"",,3,4,5\n')
    rows = read(spark, tmp_path)
    assert rows[1]["header"] == ["Day", "", "Price", ""]
    assert {n: r["fields"] for n, r in rows.items()} == {
        1: [None, "x", "1,5", None], 3: ['say "hi"', "y", None, None], 4: [None, None, "3", "4"]
    }


@pytest.mark.parametrize("size", ["40", "128m"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_equal_a_plain_reader(spark, tmp_path, size, end):
    rng = random.Random(4)
    parts = ["a", "é", " ", ",", '"', "\n", "\r\n", '","', "12"]
    rows = [["n", "text", "more\nlines"]] + [[str(i), *("".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(2))] for i in range(150)]
    with open(tmp_path / "records.csv", "w", newline="") as f:
        f.write('a "title\nsource\n"\nunits\n')
        csv.writer(f, lineterminator=end).writerows(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = read_preamble_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0]["header"] == rows[0]
    assert sorted((r["fields"] for r in found), key=lambda f: int(f[0])) == [[x or None for x in row] for row in rows[1:]]


def test_quotes_inside_plain_fields_open_nothing(spark, tmp_path):
    (tmp_path / "inch.csv").write_text(PREAMBLE + 'size,name\n5" pipe,a\n6,"b"\n7,c "d\n8,e\n')
    assert [r["fields"] for _, r in sorted(read(spark, tmp_path).items())] == [['5" pipe', "a"], ["6", "b"], ["7", 'c "d'], ["8", "e"]]


@pytest.mark.parametrize("size", ["300", "1000"])
def test_split_files_keep_their_line_numbers(spark, tmp_path, size):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(PREAMBLE + "Day,Price\n" + "".join(f"{name}{i},{i}\n" for i in range(1, 200)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        rows = read_preamble_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["fields"][0], r["line"]) for r in rows) == sorted((f"{n}{i}", i) for n in "ab" for i in range(1, 200))
