"""SQL over the registry views, with named parameters, and catalog tables over stored folders."""

from __future__ import annotations

from immunolytics.plans import coverage
from immunolytics.schema import STORED_SCHEMAS
from immunolytics.sources.sinks import create_tables
from tests.fixture import registry


def test_parameterised_sql_over_views(spark):
    reg = registry(spark)
    got = reg.sql("SELECT ssno FROM doses WHERE date = :day ORDER BY ssno", day="2021-05-10").collect()
    assert [r.ssno for r in got] == ["P2", "P3", "P4"]
    typed = reg.sql("SELECT type, count(*) AS n FROM typed_doses GROUP BY type ORDER BY type").collect()
    assert [(r.type, r.n) for r in typed] == [("V01", 5), ("V02", 2)]


def test_catalog_table_over_a_stored_folder(spark, tmp_path):
    reg = registry(spark)
    location = str(tmp_path / "patient")
    reg["patient"].write.parquet(location)
    create_tables(spark, {"patient_store": location}, {"patient_store": STORED_SCHEMAS["patient"]})
    create_tables(spark, {"patient_store": location}, {"patient_store": STORED_SCHEMAS["patient"]})
    assert spark.table("patient_store").count() == 6
    status = coverage.patient_status(reg)
    status.createOrReplaceTempView("patientstatus")
    assert spark.sql("SELECT count(*) FROM patientstatus WHERE vaccinationstatus > 0").first()[0] == 2
