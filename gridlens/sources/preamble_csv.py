"""CSV files whose header follows a few metadata lines.

Spark's CSV reader cannot skip leading lines.  The files are therefore read as
plain lines, which lets Spark split a large file over many tasks.  A line's place
in its file follows from its place in its block and the number of lines in the
blocks before.  A quoted field may go on over several lines and blocks: each line
either opens, closes, keeps or flips a quotation, and running over lines and then
over blocks tells which lines belong to one record.  Fields are kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A comma and the field after it: quoted with doubled quotes inside, or plain.
FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
#: Whole fields and their commas, then a quoted field without an end.
UNCLOSED = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text; blank fields are empty."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    quoted = F.lit(r'(?s)\A"(.*)"\z')
    return F.transform(
        fields, lambda f: F.when(f.rlike('^"'), F.replace(F.regexp_replace(f, quoted, F.lit("$1")), F.lit('""'), F.lit('"'))).otherwise(f)
    )


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``source_file``, ``block`` (where the line's part of the file begins), ``pos`` (0 = first line of the file) and ``text`` of every line."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("text"),
    )
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source_file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    blocks = blocks.select("source_file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(blocks, ["source_file", "block"]).select("source_file", "block", (F.col("id") + F.col("shift")).alias("pos"), "text")


def _quoted_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Whether each row begins inside a quotation (1) or not (0), by what the rows before it do.

    ``if_closed`` and ``if_open`` hold the state after a row for either state before it. They are
    answered for either state before the first row of ``keys``: ``from_closed`` and ``from_open``.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("flips", F.sum(F.when(F.col("if_closed") > F.col("if_open"), 1).otherwise(0)).over(so_far))
    settled = F.when(F.col("if_closed") == F.col("if_open"), F.struct("flips", F.col("if_open").alias("state")))
    rows = rows.withColumns({"settled": F.last(settled, ignorenulls=True).over(before), "turns": F.coalesce(F.max("flips").over(before), F.lit(0))})
    known = (F.col("settled.state") + F.col("turns") - F.col("settled.flips")) % 2
    return rows.withColumns({f"from_{name}": F.coalesce(known, (F.col("turns") + state) % 2) for name, state in (("closed", 0), ("open", 1))}).drop("flips", "settled", "turns")


def csv_records(spark: SparkSession, paths: str | list[str], skip: int = 0) -> DataFrame:
    """``source_file``, ``pos`` (its first line's place in the file) and ``text`` of every record after ``skip`` lines."""
    block = ["source_file", "block"]
    ends = {f"if_{name}": F.when(F.col("pos") < skip, 0).otherwise(F.concat(F.lit(quote), "text").rlike(UNCLOSED).cast("int")) for name, quote in (("closed", ""), ("open", '"'))}
    lines = _quoted_before(numbered_lines(spark, paths).withColumns(ends), block, "pos")
    summary = []
    for name in ("closed", "open"):
        state = F.col(f"from_{name}")
        summary.append(F.max_by(F.when(state == 1, F.col("if_open")).otherwise(F.col("if_closed")), "pos").alias(f"if_{name}"))
        summary.append(F.max(F.when(state == 0, F.col("pos"))).alias(f"last_{name}"))
    blocks = _quoted_before(lines.groupBy(*block).agg(*summary), ["source_file"], "block")
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("from_closed") == 1, F.col("last_open")).otherwise(F.col("last_closed"))
    blocks = blocks.select(*block, F.col("from_closed").alias("inside"), F.max(last).over(earlier).alias("begun"))
    starts = F.when(F.when(F.col("inside") == 1, F.col("from_open")).otherwise(F.col("from_closed")) == 0, F.col("pos"))
    upto = Window.partitionBy(*block).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.join(blocks, block).withColumn("record", F.coalesce(F.max(starts).over(upto), "begun")).where(F.col("pos") >= skip)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "text"))), lambda line: line.text), "\n")
    return lines.groupBy("source_file", F.col("record").alias("pos")).agg(F.regexp_replace(text, r"\r\z", "").alias("text"))


def read_preamble_csv(spark: SparkSession, paths: str | list[str], skip: int = 4) -> DataFrame:
    """One row per record: ``source_file``, ``line`` (its first line; 1 follows the header), ``header`` and ``fields``.

    Both arrays are positional and as wide as the header, whose blank names count.
    Quoted fields keep their commas, quotes and line breaks.  Blank fields and those
    that a short record lacks are NULL.  Blank lines between records are left out.
    """
    records = csv_records(spark, paths, skip).where(F.trim("text") != "")
    header = records.where(F.col("pos") == skip).select("source_file", csv_fields(F.col("text")).alias("header"), F.length(F.regexp_replace("text", "[^\n]", "")).alias("breaks"))
    data = records.where(F.col("pos") > skip).select("source_file", "pos", csv_fields(F.col("text")).alias("all_fields"))
    fields = F.transform("header", lambda _, i: F.nullif(F.get("all_fields", i), F.lit("")))
    line = (F.col("pos") - skip - F.coalesce("breaks", F.lit(0))).cast("int")
    return data.join(header, "source_file", "left").select("source_file", line.alias("line"), "header", fields.alias("fields"))


def price_rows(csv_lines: DataFrame) -> DataFrame:
    """Daily price files: the first column is the day, the second the price,
    whatever their headers say."""
    return csv_lines.select(
        "source_file",
        F.get(F.col("fields"), 0).alias("day_text"),
        F.get(F.col("fields"), 1).alias("price_text"),
    )


def generation_rows(csv_lines: DataFrame) -> DataFrame:
    """Generation report files: ``description, units, source_key`` (the first three columns) and ``cells``.

    ``cells`` has the ``year, month, cell`` of every column headed like ``Jan 2015``, in
    order of time whatever their order in the file.
    """
    pairs = F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("cell"))
    month = F.transform(pairs, lambda p: F.struct(F.try_to_date(F.concat(F.lit("1 "), F.initcap(F.trim(p["name"]))), "d MMM yyyy").alias("date"), p["cell"].alias("cell")))
    cells = F.transform(F.array_sort(F.filter(month, lambda m: m.date.isNotNull())), lambda m: F.struct(F.year(m.date).alias("year"), F.month(m.date).alias("month"), m.cell.alias("cell")))
    names = [F.get("fields", i).alias(name) for i, name in enumerate(("description", "units", "source_key"))]
    return csv_lines.select("source_file", *names, cells.alias("cells"))
