"""Distributed ingest of spreadsheet workbooks (.xlsx), one named sheet per registry table.

Spark has no spreadsheet source, so files come from the ``binaryFile`` source
or a table and are decoded on the executors with ``mapInPandas``: each task opens
its workbooks with ``zipfile`` and reads the sheet XML, shared strings and
date styles. A workbook cannot be split, so parallelism comes from the number
of files. Cells come out as text keyed by their trimmed, lower-cased header,
with the file and 0-based data row position, and are then renamed and cast to
the declared raw schemas with built-in expressions.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import itertools
import json
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunolytics.functions import parse_date
from immunolytics.schema import RAW_SCHEMAS, SHEETS, TABLES
from immunolytics.session import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
SPREADSHEET_EPOCH = dt.datetime(1899, 12, 30)
# Sheet rows that a task hands over at once.
ROWS_AT_ONCE = 10_000
CELL_SCHEMA = "sheet string, _file string, _row long, cells string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ET.fromstring(book.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", NS)
              if re.search(r"[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "").lower()))}
    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS))
            if int(xf.get("numFmtId", "0")) in DATE_FORMAT_IDS | custom}


def _serial_to_text(value: str) -> str:
    moment = SPREADSHEET_EPOCH + dt.timedelta(days=float(value))
    return moment.date().isoformat() if moment.time() == dt.time(0) else moment.isoformat(sep=" ")


def _cell_text(cell, shared: list[str], dates: set[int]) -> str | None:
    """One cell as text: dates in ISO form, whole numbers without a fraction."""
    kind, value = cell.get("t", "n"), cell.find("m:v", NS)
    if kind == "inlineStr":
        inline = cell.find("m:is", NS)
        return None if inline is None else _text(inline)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "n" and int(cell.get("s", "0")) in dates:
        return _serial_to_text(value.text)
    if kind == "n" and re.fullmatch(r"-?\d+\.0+", value.text):
        return value.text.split(".")[0]
    return value.text


def _sheet_rows(part, shared: list[str], dates: set[int]) -> Iterator[tuple[int, dict[int, str]]]:
    """(0-based row, text by column) for each row that holds a value, parsed as a stream so that long sheets need little memory."""
    place, body = -1, None
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start" and node.tag == f"{{{NS['m']}}}sheetData":
            body = node
        if event == "end" and node.tag == f"{{{NS['m']}}}row":
            place = int(node.get("r", place + 2)) - 1
            cells = {_column_index(c.get("r")) if c.get("r") else i: _cell_text(c, shared, dates)
                     for i, c in enumerate(node.iterfind("m:c", NS))}
            cells = {i: text for i, text in cells.items() if text is not None and text.strip()}
            if cells:
                yield place, cells
            body.clear()


def read_sheets(content: bytes, wanted: set[str]) -> Iterator[tuple[str, int, dict[str, str]]]:
    """(sheet name, 0-based data row, text by trimmed lower-case header) for each filled row of the wanted sheets of one workbook."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    dates = _date_styles(book)
    rels = {r.get("Id"): r.get("Target") for r in
            ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iterfind("rel:Relationship", NS)}
    for sheet in ET.fromstring(book.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", NS):
        name = sheet.get("name")
        if name not in wanted:
            continue
        target = rels[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
        with book.open(target if target.startswith("xl/") else f"xl/{target}") as part:
            rows = _sheet_rows(part, shared, dates)
            top, header = next(rows, (0, {}))
            header = {i: text.strip().lower() for i, text in header.items()}
            for place, cells in rows:
                yield name, place - top - 1, {header[i]: text for i, text in cells.items() if i in header}


def _decode(sheets: set[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = ((name, str(path), place, json.dumps(cells)) for name, place, cells in read_sheets(bytes(content), sheets))
                while part := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(part, columns=["sheet", "_file", "_row", "cells"])
    return decode


def workbook_cells(files: DataFrame) -> DataFrame:
    """Every filled data row of the registry sheets in workbooks given as (path, content): (sheet, _file, _row, cells).

    Workbooks are dealt out by path first, since a table or folder of small files
    reaches Spark in few partitions and unpacking takes far longer than moving
    the packed bytes. Cells travel from the Python workers as JSON text and
    become a map on the JVM side.
    """
    ship_package(files.sparkSession)
    sheets = {SHEETS[t][0] for t in TABLES}
    decoded = files.select("path", "content").repartition("path").mapInPandas(_decode(sheets), CELL_SCHEMA)
    return decoded.withColumn("cells", F.from_json("cells", "map<string, string>"))


def _cast(text: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(text).cast("timestamp_ntz")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return text.try_cast("double").try_cast(dtype)
    return text


def row_ordinals(df: DataFrame, name: str) -> DataFrame:
    """A global 0-based position: files in path order, rows in sheet order; empty rows count as well.

    Each file's offset is a running sum over one row per file, so no task sees
    more than its own rows.
    """
    counts = df.groupBy("_file").agg((F.max("_row") + 1).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return df.join(offsets.select("_file", "_offset"), "_file").withColumn(
        name, (F.col("_offset") + F.col("_row")).cast("long")).drop("_offset")


def raw_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The twelve raw tables from workbooks given as (path, content), typed by the raw schemas.

    Headers are matched trimmed and case-insensitively, then renamed as the
    sheet layouts declare. A missing column or an empty cell is NULL; rows
    without any value are left out. The vaccine sheet's ``tempmin``/``tempmax``
    and the transport log's row position (as ``logid`` when the sheet has none)
    are kept for the load job to conform. Each table also has ``_file`` and
    ``_row``, and ``_rejected``: the columns whose text is not of the declared
    type, with that text. Such values are NULL in their own column. The decoded
    cells are checkpointed so the workbooks are opened once.
    """
    cells = workbook_cells(files).checkpoint()
    out = {}
    for table in TABLES:
        sheet, renames = SHEETS[table]
        rows = cells.filter(F.col("sheet") == sheet)
        if table == "transportlog":
            rows = row_ordinals(rows, "_position")
        texts = {}
        for field in RAW_SCHEMAS[table].fields:
            names = [field.name] + [old for old, new in renames.items() if new == field.name]
            texts[field.name] = F.coalesce(*[F.col("cells")[n] for n in names])
            if table == "transportlog" and field.name == "logid":
                texts["logid"] = F.coalesce(texts["logid"], F.col("_position").cast("string"))
        values = {f.name: _cast(texts[f.name], f.dataType) for f in RAW_SCHEMAS[table].fields}
        wrong = [F.when(values[name].isNull() & text.isNotNull(), F.struct(F.lit(name).alias("column"), text.alias("text")))
                 for name, text in texts.items()]
        out[table] = rows.select(*[value.alias(name) for name, value in values.items()], "_file", "_row",
                                 F.array_compact(F.array(*wrong)).alias("_rejected"))
    return out


def ingest_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> dict[str, DataFrame]:
    """`raw_tables` of the workbooks in the folder ``path`` and the folders below it."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path))
    return raw_tables(files)


def workbook_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of `raw_tables` in one frame: ``tbl``, ``file``, ``row``, ``record`` (the typed values as JSON) and ``rejected``."""
    parts = [df.select(F.lit(name).alias("tbl"), F.col("_file").alias("file"), F.col("_row").alias("row"),
                       F.to_json(F.struct(*RAW_SCHEMAS[name].names)).alias("record"), F.col("_rejected").alias("rejected"))
             for name, df in tables.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def workbook_registry(spark: SparkSession, path: str, glob: str = "*.xlsx"):
    """A `Registry` over the tables ingested from the workbooks under ``path``, ready for the load job."""
    from immunolytics.registry import Registry
    return Registry(spark, {t: df.drop("_file", "_row", "_rejected") for t, df in ingest_workbooks(spark, path, glob).items()})
