"""Workbook ingest from files built here, and a JDBC round trip through an in-process Derby database."""

from __future__ import annotations

import datetime as dt
import io
import re
import uuid
import zipfile
from xml.sax.saxutils import escape

from immunolytics.sources.sinks import publish_table
from immunolytics.schema import TABLES
from immunolytics import jobs
from immunolytics.sources.workbook import ingest_workbooks, raw_tables, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A small workbook using shared strings and a date style, as spreadsheet programs write them."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, dt.date):
            return f'<c r="{ref}" s="1"><v>{(v - dt.date(1899, 12, 30)).days}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        strings.append(str(v))
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = list(sheets)
        for i, name in enumerate(names):
            body = "".join(f'<row r="{r + 1}">' + "".join(cell(f"{chr(65 + c)}{r + 1}", v) for c, v in enumerate(row))
                           + "</row>" for r, row in enumerate(sheets[name]))
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets>' + "".join(
                       f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="r{i}"/>' for i, n in enumerate(names))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{RELS}">' + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(names))) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                   "</cellXfs></styleSheet>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    return out.getvalue()


def test_workbooks_fix_headers_and_keep_positions(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(_xlsx({
        "Transportation log": [["batchID", "arrival", "departure ", "dateArr", "dateDep"],
                               ["B1", "North", "South", dt.date(2021, 5, 2), dt.date(2021, 5, 1)],
                               ["B2", None, "North", dt.date(2021, 5, 8), dt.date(2021, 5, 7)]],
        "VaccinePatients": [["date", "location", "patientSsNo"], [dt.date(2021, 5, 10), "North", "P2"]],
        "Diagnosis": [["patient", "symptom", "date"], ["P5", "rash", 44237], ["P1", "rash", "2021-5-11"]],
    }))
    (folder / "b.xlsx").write_bytes(_xlsx({
        "Transportation log": [["batchID", "arrival", "departure ", "dateArr", "dateDep"],
                               ["B3", "East", "North", dt.date(2021, 5, 3), dt.date(2021, 5, 2)]],
        "VaccinationStations": [["name", "address", "phone"], ["Nörth", "1 Oak St HELSINKI", "555-01"]],
    }))
    tables = ingest_workbooks(spark, str(folder))
    log = sorted((r.logid, r.batchid, r.arrival, r.departure, r.datearr) for r in tables["transportlog"].collect())
    assert log == [(0, "B1", "North", "South", dt.date(2021, 5, 2)), (1, "B2", None, "North", dt.date(2021, 5, 8)),
                   (2, "B3", "East", "North", dt.date(2021, 5, 3))]
    assert [(r.date, r.station, r.ssno) for r in tables["vaccinated"].collect()] == [(dt.date(2021, 5, 10), "North", "P2")]
    assert sorted((r.ssno, r.date) for r in tables["diagnosis"].collect()) == [("P1", "2021-5-11"), ("P5", "44237")]
    assert [r.name for r in tables["vaccstation"].collect()] == ["Nörth"]
    assert tables["patient"].count() == 0


def test_workbook_values_of_the_wrong_type_are_reported(spark):
    # Made-up rows with the slips that typed-in sheets hold.
    books = [("a", _xlsx({"Other": [["x"], [1]], "VaccineBatch": [
                 ["batchID", "amount", "Type ", "manufDate", "location"], ["B1", "n/a", "V1", "31.2.1960", "North"],
                 [None, " ", None], ["B2", 20.0, "V1", dt.date(2021, 1, 5), None]]})),
             ("b", _xlsx({"Transportation log": [["batchID", "dateArr"], [], ["B1", "2021-05-02"], [], ["B2", "unknown"]], "Symptoms": []})),
             ("c", _xlsx({"Transportation log": [["batchID", "dateArr"], ["B3", None]]}))]
    tables = raw_tables(spark.createDataFrame(books, "path string, content binary"))
    batches = {r.batchid: r for r in tables["batch"].collect()}
    assert sorted(batches) == ["B1", "B2"] and (batches["B2"].amount, batches["B2"].manufdate) == (20, dt.date(2021, 1, 5))
    assert [tuple(x) for x in batches["B1"]._rejected] == [("amount", "n/a"), ("manufdate", "31.2.1960")]
    assert (batches["B1"].amount, batches["B1"].manufdate, batches["B1"].station, batches["B2"]._row) == (None, None, "North", 2)
    assert sorted((r.logid, r.batchid, len(r._rejected)) for r in tables["transportlog"].collect()) == [(1, "B1", 0), (3, "B2", 1), (4, "B3", 0)]
    assert workbook_rows(tables).groupBy("tbl").count().count() == 2


def test_every_filled_workbook_row_arrives(spark, sf001):
    """Rows with a value are counted in the sheets' text here, without parsing cells."""
    filled = 0
    for book in spark.read.parquet(f"{sf001}/workbook.parquet").collect():
        with zipfile.ZipFile(io.BytesIO(book.content)) as z:
            for part in z.namelist():
                if part.startswith("xl/worksheets/") and part.endswith(".xml"):
                    rows = re.findall(r"<row\b[^>]*?(?:/>|>(.*?)</row>)", z.read(part).decode(), re.S)
                    filled += sum(1 for r in rows if re.search(r"<v>[^<]|<t[^>]*>[^<]", r)) - 1
    got = jobs.ingest_workbooks(spark, sf001).collect()
    assert len(got) == filled > 1000 and len({(r.tbl, r.file, r.row) for r in got}) == filled
    wrong = [x for r in got for x in r.rejected]
    assert 0 < len(wrong) < 0.02 * filled and len({r.tbl for r in got}) == len(TABLES)


def test_a_published_table_is_replaced(spark, tmp_path):
    for version, rows in enumerate(([(1, "a"), (2, "b")], [(3, "c")])):
        publish_table(spark.createDataFrame(rows, "id int, name string"), "published_numbers", f"{tmp_path}/v{version}")
        assert sorted(map(tuple, spark.table("published_numbers").collect())) == rows
