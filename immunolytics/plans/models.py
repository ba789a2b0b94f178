"""Learned estimates: post-dose symptom risk, station dose forecasts, station profiles and reserves.

Training and scoring run on Spark ML over the whole registry; features are
built with DataFrame expressions, and only model coefficients and cluster
centres, whose size is fixed by the feature count, reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions import age_band, age_years, weekday_name
from immunolytics.plans.logistics import session_utilization
from immunolytics.plans.safety import followed_within
from immunolytics.registry import Registry

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def held_out(ssno_col: str = "ssno") -> F.Column:
    """True for patients in the last fifth of a fixed hash of their ssno: the evaluation set."""
    return F.pmod(F.xxhash64(F.col(ssno_col)), F.lit(5)) == 4


def dose_risk_features(reg: Registry, days: int = 14) -> DataFrame:
    """One row per typed dose of a known patient with its features and label.

    Label 1 when a usable diagnosis of the same ssno falls 1 to ``days`` days
    after the dose. The patient's first row by birth date, then gender, gives
    the demographics; the dose number is the rank of the date among the
    patient's distinct dose days (a window bounded by the calendar).
    """
    order = F.struct(F.col("dob").isNull(), F.col("dob"), F.col("gender").isNull(), F.col("gender"))
    patients = (reg["patient"].groupBy("ssno").agg(F.min(F.struct(order.alias("k"), "dob", "gender")).alias("p"))
                .select("ssno", "p.dob", "p.gender"))
    typed = reg.typed_doses().join(patients, "ssno")
    number = (reg.dose_days().withColumn("dose_number", F.dense_rank().over(Window.partitionBy("ssno").orderBy("date"))))
    hits = followed_within(typed, reg.diagnoses(), days).select("ssno", "date").distinct().withColumn("label", F.lit(1))
    return (typed.join(number, ["ssno", "date"]).join(hits, ["ssno", "date"], "left")
            .select("ssno", "date", "station", "type",
                    F.coalesce(age_band(age_years("dob", F.col("date"))), F.lit("unknown")).alias("agegroup"),
                    F.coalesce(F.col("gender"), F.lit("null")).alias("gender"),
                    F.col("dose_number").cast("double").alias("dose_number"),
                    F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label")))


def post_dose_symptom_model(reg: Registry, model_path: str | None = None, metrics_path: str | None = None,
                            days: int = 14) -> DataFrame:
    """Per dose, the fitted chance of a diagnosis within ``days`` days, from age band, gender, type and dose number.

    Logistic regression on the patients outside the held-out fifth; every dose
    is scored. With ``model_path`` the fitted pipeline is saved; with
    ``metrics_path`` the held-out calibration (mean p against label rate,
    overall and per type) and AUC are stored there.
    """
    data = dose_risk_features(reg, days).withColumn("_held_out", held_out()).checkpoint()
    cats = ["agegroup", "gender", "type"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep",
                            stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep", dropLast=True),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["dose_number"], outputCol="features"),
              LogisticRegression(labelCol="label", featuresCol="features", regParam=0.0, maxIter=100)]
    model = Pipeline(stages=stages).fit(data.filter(~F.col("_held_out")))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    if metrics_path:
        evaluation = scored.filter(F.col("_held_out"))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(evaluation)
        calibration = (evaluation.groupBy("type").agg(F.count("*").alias("doses"), F.avg("p").alias("mean_p"),
                                                      F.avg("label").alias("label_rate"))
                       .unionByName(evaluation.agg(F.count("*").alias("doses"), F.avg("p").alias("mean_p"),
                                                   F.avg("label").alias("label_rate")).withColumn("type", F.lit(None)))
                       .withColumn("auc", F.lit(auc)))
        calibration.write.mode("errorifexists").parquet(metrics_path)
    return scored.select("ssno", "date", "station", "type", "label", "p")


def station_daily_doses(reg: Registry) -> DataFrame:
    """Distinct doses per (station, date)."""
    return reg.doses().groupBy("station", "date").agg(F.count("*").alias("doses"))


def station_dose_forecast(reg: Registry, horizon: int = 14, weeks: int = 4, as_of=None) -> DataFrame:
    """Forecast each station's daily doses for the ``horizon`` days after ``as_of`` (default: the last dose day).

    Seasonal average: a day's forecast is the mean of the same weekday over the
    previous ``weeks`` weeks, days without doses counting as zero. Everything
    is joins on (station, date) over one row per station and day.
    """
    daily = station_daily_doses(reg)
    if as_of is None:
        end = reg["vaccinated"].select(F.max("date")).scalar()
    else:
        end = F.to_date(F.lit(str(as_of)))
        daily = daily.filter(F.col("date") <= end)
    stations = daily.select("station").distinct()
    targets = stations.select("station", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon)))
                              .alias("date"))
    looks = targets.select("station", "date", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k")) \
        .withColumn("past", F.date_sub("date", F.col("k") * 7))
    past = daily.select("station", F.col("date").alias("past"), "doses")
    return (looks.join(past, ["station", "past"], "left")
            .groupBy("station", "date").agg((F.sum(F.coalesce("doses", F.lit(0))) / weeks).alias("forecast"))
            .withColumn("weekday", weekday_name("date")))


def station_profiles(reg: Registry) -> DataFrame:
    """Per station: share of doses and of sessions on each weekday, log volumes and staffed weekdays."""
    def shares(df: DataFrame, prefix: str) -> DataFrame:
        counted = df.withColumn("weekday", weekday_name("date")).groupBy("station").pivot(
            "weekday", list(WEEKDAY_NAMES)).agg(F.count(F.lit(1)))
        total = sum(F.coalesce(F.col(d), F.lit(0)) for d in WEEKDAY_NAMES)
        return counted.select("station", total.alias(f"{prefix}_total"),
                              *[(F.coalesce(F.col(d), F.lit(0)) / total).alias(f"{prefix}_{d[:3].lower()}")
                                for d in WEEKDAY_NAMES])
    doses = shares(reg.doses(), "doses")
    sessions = shares(reg["vaccination"].select("date", "station").distinct(), "sessions")
    staffed = (reg["vaccinationshift"].groupBy("station")
               .agg(F.countDistinct("weekday").alias("staffed_days"), F.countDistinct("worker").alias("workers")))
    return (doses.join(sessions, "station", "full").join(staffed, "station", "left").na.fill(0)
            .withColumn("log_doses", F.log1p("doses_total")).withColumn("log_sessions", F.log1p("sessions_total")))


def station_profile_clusters(reg: Registry, k: int = 4, seed: int = 7) -> DataFrame:
    """Group stations by weekday profile and volume of doses and sessions (k-means on standardised features).

    Returns each station with its cluster, volumes and busiest dose weekday.
    """
    profiles = station_profiles(reg).checkpoint()
    feature_cols = ([f"doses_{d[:3].lower()}" for d in WEEKDAY_NAMES] + [f"sessions_{d[:3].lower()}" for d in WEEKDAY_NAMES]
                    + ["log_doses", "log_sessions", "staffed_days"])
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled) \
        .transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    busiest = F.array_max(F.array(*[F.struct(F.col(f"doses_{d[:3].lower()}").cast("double").alias("share"),
                                              F.lit(d).alias("day")) for d in WEEKDAY_NAMES]))
    return (model.transform(scaled)
            .select("station", "cluster", F.col("doses_total").alias("doses"),
                    F.col("sessions_total").alias("sessions"), "workers", busiest["day"].alias("busiest_weekday")))


def reserve_by_station_model(reg: Registry, quantile: float = 0.9, holdout_share: float = 0.2) -> DataFrame:
    """Per station, the share of a session's batch to reserve: a high quantile of its past use ratios.

    Learned on the earlier sessions and checked on the latest ``holdout_share``
    of session dates: ``holdout_coverage`` is the fraction of held-out sessions
    whose use ratio the learned share covers. Quantiles are sketches combined
    map-side per station.
    """
    ratios = session_utilization(reg).filter(F.col("ratio").isNotNull())
    cut = ratios.select(F.percentile_approx(F.unix_date("date"), 1 - holdout_share, 10_000)).scalar()
    train = ratios.filter(F.unix_date("date") <= cut)
    test = ratios.filter(F.unix_date("date") > cut)
    learned = train.groupBy("station").agg(
        F.count("*").alias("sessions"), F.avg("ratio").alias("mean_ratio"),
        F.least(F.lit(1.0), F.percentile_approx("ratio", quantile, 10_000)).alias("reserve_share"))
    checked = (test.join(learned.select("station", "reserve_share"), "station")
               .groupBy("station").agg(F.count("*").alias("held_out_sessions"),
                                       F.avg((F.col("ratio") <= F.col("reserve_share")).cast("double"))
                                       .alias("holdout_coverage")))
    return learned.join(checked, "station", "left")
