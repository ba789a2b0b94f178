"""The registry: the twelve raw tables of one extract, and the frames shared by the analyses.

Every analysis takes a `Registry`. The shared frames are built once per
registry, so an analysis that needs the typed doses twice, or a report run that
builds twenty analyses, plans the same subtrees and lets Spark reuse their
exchanges instead of repeating the joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from immunolytics.functions import parse_date
from immunolytics.schema import RAW_SCHEMAS, TABLES


class Registry:
    """Raw registry tables plus the derived frames most analyses start from."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame],
                 loader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self._frames = dict(frames)
        self._loader = loader
        self._derived: dict[str, DataFrame] = {}
        self._files: Callable[[str], str] | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str, layout: str = "{table}.parquet") -> "Registry":
        """Read each table at ``<path>/<layout>`` (a file or a folder of files) with the declared raw schema.

        A table is opened (its files listed) the first time an analysis asks for
        it, so a job touching three tables never lists the other nine; scans
        read only the columns and rows the analysis needs.
        """
        root = path.rstrip("/")

        def load(name: str) -> DataFrame:
            return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root}/{layout.format(table=name)}")
        reg = cls(spark, {}, load)
        reg._files = lambda name: f"{root}/{layout.format(table=name)}"
        return reg

    def stored_schema(self, name: str) -> StructType:
        """The schema that the table's own files carry, whatever schema they are read with."""
        return self.spark.read.parquet(self._files(name)).schema if self._files else self[name].schema

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in TABLES:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    # Doses and sessions ---------------------------------------------------

    def doses(self) -> DataFrame:
        """Distinct (date, station, ssno): one dose at one station."""
        return self._once("doses", lambda: self["vaccinated"].select("date", "station", "ssno").distinct())

    def dose_days(self) -> DataFrame:
        """Distinct (date, ssno): a patient's dose days, whatever the station."""
        return self._once("dose_days", lambda: self["vaccinated"].select("date", "ssno").distinct())

    def first_dose_days(self) -> DataFrame:
        """Each patient code with its earliest dose day."""
        return self._once("first_dose_days", lambda: self["vaccinated"].groupBy("ssno").agg(F.min("date").alias("date")))

    def sessions(self) -> DataFrame:
        """Distinct (date, station, batchid) sessions, batchid possibly NULL."""
        return self._once("sessions", lambda: self["vaccination"].select("date", "station", "batchid").distinct())

    def session_types(self) -> DataFrame:
        """Sessions with a known batch, one row per batch type variant."""
        def build():
            batches = self["batch"].select("batchid", "type").distinct()
            return (self.sessions().filter(F.col("batchid").isNotNull())
                    .join(batches, "batchid").select("date", "station", "batchid", "type"))
        return self._once("session_types", build)

    def session_dose_counts(self) -> DataFrame:
        """Number of distinct doses per (date, station), aggregated before any join."""
        return self._once("session_dose_counts",
                          lambda: self.doses().groupBy("date", "station").agg(F.count("*").alias("n")))

    def typed_doses(self) -> DataFrame:
        """Each dose with the session batch and vaccine type it was given from.

        Doses match sessions on exact (date, station) and sessions match batches on
        batchid; doses without a session or with an unknown batch drop out, and a
        session or batch entered twice with different values gives one row per variant.
        """
        return self._once("typed_doses", lambda: self.doses().join(self.session_types(), ["date", "station"])
                          .select("ssno", "date", "station", "batchid", "type"))

    # Diagnoses and symptoms -----------------------------------------------

    def diagnosis_parsed(self) -> DataFrame:
        """Raw diagnosis rows with the parsed date as ``parsed`` (NULL when unusable)."""
        return self._once("diagnosis_parsed",
                          lambda: self["diagnosis"].withColumn("parsed", parse_date(F.col("date"))))

    def diagnoses(self) -> DataFrame:
        """Distinct usable (ssno, symptom, date) with the date parsed."""
        return self._once("diagnoses", lambda: self.diagnosis_parsed().filter(F.col("parsed").isNotNull())
                          .select("ssno", "symptom", F.col("parsed").alias("date")).distinct())

    def critical_symptoms(self) -> DataFrame:
        """Names of symptoms with criticality 1."""
        return self._once("critical_symptoms", lambda: self["symptom"].filter(F.col("criticality") == 1)
                          .select("name").distinct())

    # Many analyses in one run -------------------------------------------------

    def cached_by_patient(self) -> tuple["Registry", list[DataFrame]]:
        """A registry over the same tables for many analyses in a row, and its cached frames, to unpersist afterwards.

        Patients, doses and diagnoses are cached spread by patient code, so joins
        and counts per patient do not shuffle them again. Sessions with their
        vaccine types are cached too, one row per session.
        """
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = {t: self[t].repartition(parts, "ssno") for t in ("patient", "diagnosis")}
        reg = Registry(self.spark, {**self._frames, **spread}, self._loader)
        reg._derived["doses"] = self["vaccinated"].select("date", "station", "ssno").repartition(parts, "ssno").distinct()
        reg._derived["dose_days"] = reg.doses().select("date", "ssno").distinct()
        reg._derived["first_dose_days"] = reg.dose_days().groupBy("ssno").agg(F.min("date").alias("date"))
        reg._derived["typed_doses"] = reg.typed_doses().repartition(parts, "ssno")
        cached = [reg["patient"], reg.doses(), reg.dose_days(), reg.session_types(), reg.typed_doses(), reg.diagnoses(),
                  reg.session_dose_counts()]
        return reg, [frame.persist() for frame in cached]

    # SQL access -------------------------------------------------------------

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish the raw tables and the shared frames as temporary views; return their names.

        The shared frames appear as ``doses``, ``dose_days``, ``sessions``,
        ``typed_doses`` and ``diagnoses_clean``.
        """
        views = {**{t: self[t] for t in TABLES}, "doses": self.doses(), "dose_days": self.dose_days(), "sessions": self.sessions(),
                 "typed_doses": self.typed_doses(), "diagnoses_clean": self.diagnoses()}
        for name, df in views.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{n}" for n in views]

    def sql(self, text: str, **args) -> DataFrame:
        """Run SQL over the registry's views, with named parameters (``:name`` in the text)."""
        self.register_views()
        return self.spark.sql(text, args=args or None)
