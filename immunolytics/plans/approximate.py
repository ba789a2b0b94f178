"""Approximate and sampled answers for dashboards and audits.

Sketches (HyperLogLog, quantile summaries) are built per group with partial
aggregation, so each task ships one small sketch per group instead of rows,
however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.functions import age_years
from immunolytics.operators import stratified_sample
from immunolytics.plans.coverage import DEFAULT_AS_OF, dose_intervals
from immunolytics.registry import Registry

# Quantile accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000


def approx_people_by_station(reg: Registry, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct people and exact dose rows per station.

    The HyperLogLog sketch at lgConfigK 14 has a relative standard error near
    0.8%; below a few hundred distinct values it keeps exact hashes, so small
    stations are counted exactly. The estimate never exceeds the row count.
    """
    per_station = reg["vaccinated"].groupBy("station").agg(
        F.count("*").alias("doses"), F.hll_sketch_agg("ssno", lg_config_k).alias("_sketch"))
    return per_station.select("station", F.least(F.hll_sketch_estimate("_sketch"), F.col("doses")).alias("people"),
                              "doses")


def approx_dose_gap_quantiles(reg: Registry) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of days between successive doses, per type of the later dose."""
    types = reg.typed_doses().select("ssno", "date", "type").distinct()
    gaps = dose_intervals(reg).join(types, ["ssno", "date"])
    q = F.percentile_approx("gap_days", [0.1, 0.5, 0.9], ACCURACY)
    return (gaps.groupBy("type").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("type", "n", *[F.col("_q")[i].cast("int").alias(name) for i, name in
                                   enumerate(("p10", "p50", "p90"))]))


def approx_station_median_age(reg: Registry, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median age at ``as_of`` of the distinct people dosed at each station."""
    people = reg["vaccinated"].select("station", "ssno").distinct()
    dobs = reg["patient"].filter(F.col("dob").isNotNull()).select("ssno", "dob").distinct()
    aged = people.join(dobs, "ssno").withColumn("age", age_years("dob", as_of))
    return (aged.groupBy("station")
            .agg(F.count("*").alias("n"), F.percentile_approx("age", 0.5, ACCURACY).cast("int").alias("median_age")))


def busiest_stations(reg: Registry, share: float = 0.01) -> DataFrame:
    """Stations handling at least ``share`` of all dose rows, repeats included.

    The per-station counts are exact: a grouped count combines map-side into one
    row per station per task, which is already as small as a heavy-hitter
    sketch would be and has no error.
    """
    counts = reg["vaccinated"].groupBy("station").agg(F.count("*").alias("doses"))
    total = reg["vaccinated"].select(F.count("*")).scalar()
    return (counts.filter(F.col("doses") >= F.lit(share) * total)
            .select("station", "doses", (F.col("doses") / total).alias("share")))


BUSIEST_STATIONS_SQL = """
SELECT station, count(*) AS doses, count(*) / (SELECT count(*) FROM vaccinated) AS share
FROM vaccinated GROUP BY station HAVING count(*) >= 0.01 * (SELECT count(*) FROM vaccinated)
"""


def sample_dose_audit(reg: Registry, seed: int, fraction: float = 0.01) -> DataFrame:
    """Exactly max(1, round-half-up(fraction x n)) distinct doses from each station's n, reproducible by seed."""
    return stratified_sample(reg.doses(), "station", fraction, seed)
