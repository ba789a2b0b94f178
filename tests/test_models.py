"""Learned estimates checked on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from immunolytics.plans import models
from immunolytics.registry import Registry


def test_symptom_model_is_calibrated_on_held_out(spark, odd, tmp_path):
    reg = Registry.open(spark, odd)
    scores = models.post_dose_symptom_model(reg, str(tmp_path / "model"), str(tmp_path / "metrics"))
    assert scores.count() == reg.typed_doses().join(reg["patient"].select("ssno").distinct(), "ssno").count()
    metrics = spark.read.parquet(str(tmp_path / "metrics")).collect()
    overall = [m for m in metrics if m.type is None][0]
    assert abs(overall.mean_p - overall.label_rate) < 0.02
    for m in metrics:
        if m.type is not None and m.doses >= 500:
            assert abs(m.mean_p - m.label_rate) < 0.02, m
    assert 0.0 <= overall.auc <= 1.0
    assert scores.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_symptom_model_ranks_when_type_matters(spark, tmp_path):
    # Made-up registry: every V02 dose is followed by a rash five days later, V01 doses never are.
    import datetime as dt
    from immunolytics.schema import RAW_SCHEMAS
    t0 = dt.date(2021, 3, 1)
    patients, doses, sessions = [], [], []
    for i in range(600):
        ssno = f"P{i:04d}"
        day = t0 + dt.timedelta(days=i % 60)
        station = f"S{i % 3}"
        patients.append((ssno, f"Name {i}", dt.date(1950 + i % 50, 1, 1), "MF"[i % 2]))
        doses.append((day, station, ssno, dt.datetime.combine(day, dt.time(9))))
    for k in range(60):
        for s in range(3):
            sessions.append((t0 + dt.timedelta(days=k), f"S{s}", f"B{s}"))
    batches = [(f"B{s}", 100, "V02" if s == 1 else "V01", "M1", t0, t0 + dt.timedelta(days=400), f"S{s}")
               for s in range(3)]
    # Station S1 uses the V02 batch, so exactly the doses given there are followed by a rash.
    diag = [(p, "rash", str(d + dt.timedelta(days=5)), dt.datetime.combine(d, dt.time(18)))
            for d, station, p, _ in doses if station == "S1"]
    frames = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}
    frames.update({"patient": spark.createDataFrame(patients, RAW_SCHEMAS["patient"]),
                   "vaccinated": spark.createDataFrame(doses, RAW_SCHEMAS["vaccinated"]),
                   "vaccination": spark.createDataFrame(sessions, RAW_SCHEMAS["vaccination"]),
                   "batch": spark.createDataFrame(batches, RAW_SCHEMAS["batch"])})
    frames["diagnosis"] = spark.createDataFrame(diag, RAW_SCHEMAS["diagnosis"])
    models.post_dose_symptom_model(Registry(spark, frames), None, str(tmp_path / "metrics"))
    overall = [m for m in spark.read.parquet(str(tmp_path / "metrics")).collect() if m.type is None][0]
    assert overall.auc > 0.95


def test_forecast_beats_zero_on_held_out_days(spark, odd):
    reg = Registry.open(spark, odd)
    forecast = models.station_dose_forecast(reg, as_of="2022-05-31")
    actual = models.station_daily_doses(reg).filter(F.col("date").between("2022-06-01", "2022-06-14"))
    joined = forecast.join(actual, ["station", "date"], "left").fillna(0, ["doses"])
    errors = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("doses"))).alias("model"),
                        F.avg(F.abs(F.col("doses"))).alias("zero")).first()
    assert errors.model < errors.zero


def test_clusters_cover_every_station(spark, odd):
    reg = Registry.open(spark, odd)
    clusters = models.station_profile_clusters(reg, k=3)
    stations = reg.doses().select("station").union(reg["vaccination"].select("station")).distinct().count()
    assert clusters.select("station").distinct().count() == stations


def test_reserve_share_covers_most_held_out_sessions(spark, odd):
    reg = Registry.open(spark, odd)
    got = models.reserve_by_station_model(reg).filter(F.col("held_out_sessions") >= 20).collect()
    assert got and all(r.holdout_coverage >= 0.7 for r in got)
