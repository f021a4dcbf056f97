"""Warn groups of people ahead: how likely the air-quality index soon passes their limit.

For each group a logistic function is fitted on what is known at a reading: how often the limit
was passed within the next hours at this station and at this hour of day, the latest index, and
its mean over recent readings.  A fitted model is four small tables that can be saved and read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.frames import join_small, write_all, written
from airshed.functions.stats import row_mean
from airshed.functions.timecols import epoch_micros
from airshed.operators.alerts import LIMITS
from airshed.operators.sequence import series_positions

WINDOW_HOURS = 6
RECENT, LONGER = (1, 2, 3, 4, 5), (8, 12, 16, 20, 23)
FEATURES = ["share", "hour_share", "last", "recent", "longer"]


@dataclass
class WarningModel:
    """``shares`` (station_id and a column per group), ``typical`` (the same over all stations, one
    row), ``hours`` (hour, and by how much it differs per group), ``weights`` (risk_group,
    intercept, weights)."""

    shares: DataFrame
    typical: DataFrame
    hours: DataFrame
    weights: DataFrame

    def save(self, path: str) -> None:
        write_all([lambda f=f: getattr(self, f.name).write.mode("overwrite").parquet(f"{path}/{f.name}") for f in fields(self)])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WarningModel:
        return cls(*[spark.read.parquet(f"{path}/{f.name}") for f in fields(cls)])


def readings_with_outcomes(series: DataFrame, limits: Mapping[str, float] = LIMITS, hours: int = WINDOW_HOURS,
                           sizing: DataFrame | None = None) -> DataFrame:
    """What is known at each reading, and per group a column ``outcome_<group>``.

    The outcome is whether a later reading of the station, at most ``hours`` later, has an index
    above the limit; null if none of them has an index.  Each reading carries the next one's
    index, and the nearest such index above the limit gives the outcome.  So a station that
    reports every second costs no more per reading than one that reports every hour.
    """
    lags = [("aqi", k) for k in (*RECENT, *LONGER)]
    rows = series_positions(series.select("station_id", "ts", "aqi"), "station_id", "ts", anchors=["aqi"], lags=lags,
                            leads=[("aqi", 1), ("ts", 1)], sizing=sizing)

    later = {"_any": F.col("_lead1__aqi").isNotNull(), **{f"_above{k}": F.col("_lead1__aqi") > limit for k, limit in enumerate(limits.values())}}
    rows = rows.select("station_id", "ts", F.hour("ts").alias("hour"), F.col("_prev_val__aqi").alias("last"),
                       row_mean("aqi", *[f"_lag{k}__aqi" for k in RECENT]).alias("recent"),
                       row_mean("aqi", *[f"_lag{k}__aqi" for k in (*RECENT, *LONGER)]).alias("longer"),
                       *[F.when(found, F.col("_lead1__ts")).alias(name) for name, found in later.items()])
    rows = series_positions(rows, "station_id", "ts", anchors=list(later), sizing=sizing)
    soon = {c: F.coalesce(epoch_micros(F.col(f"_next_val__{c}")) - epoch_micros(F.col("ts")) <= hours * 3_600_000_000, F.lit(False)) for c in later}
    return rows.select("station_id", "ts", "hour", "last", "recent", "longer",
                       *[F.when(soon["_any"], soon[f"_above{k}"]).alias(f"outcome_{group}") for k, group in enumerate(limits)])


def _features(rows: DataFrame, model: WarningModel, groups: list[str]) -> DataFrame:
    """One column per group with its features in the order of ``FEATURES``; none is null."""
    typical = model.typical.first().asDict()
    hours = model.hours.select("hour", *[F.col(g).alias(f"_hour_{g}") for g in groups])  # 24 rows
    rows = join_small(rows, model.shares.select("station_id", *[F.col(g).alias(f"_share_{g}") for g in groups]), "station_id", "left") \
        .join(F.broadcast(hours), "hour", "left")

    def odds(share: Column) -> Column:
        inside = F.least(F.greatest(share, F.lit(0.01)), F.lit(0.99))
        return F.log(inside / (1 - inside))

    level = lambda *known: F.log1p(F.greatest(F.coalesce(*known, F.lit(0.0)), F.lit(0.0)))
    index = [level("last"), level("recent", "last"), level("longer", "last")]
    out = {}
    for g in groups:
        share = F.coalesce(f"_share_{g}", F.lit(0.5 if typical[g] is None else typical[g]))
        out[f"constant_{g}"] = share
        out[f"features_{g}"] = F.array(odds(share), odds(share + F.coalesce(f"_hour_{g}", F.lit(0.0))), *index)
    return rows.withColumns(out).drop(*[f"_{kind}_{g}" for g in groups for kind in ("share", "hour")])


def fit_warnings(rows: DataFrame, validation_start: Column, test_start: Column, limits: Mapping[str, float] = LIMITS,
                 hours: int = WINDOW_HOURS) -> WarningModel:
    """Learn from readings whose whole window lies before ``test_start``; ``rows`` come from ``readings_with_outcomes``."""
    spark, groups = rows.sparkSession, list(limits)
    known = rows.where(F.col("ts") + F.expr(f"INTERVAL {int(hours)} HOURS") < test_start)
    train = known.where(F.col("ts") < validation_start)
    value = {g: F.col(f"outcome_{g}").cast("double") for g in groups}
    shares = train.groupBy("station_id").agg(*[F.avg(x).alias(g) for g, x in value.items()])
    typical = train.agg(*[F.avg(x).alias(g) for g, x in value.items()])
    hourly = join_small(train, shares, "station_id").groupBy("hour").agg(*[F.avg(x - F.col(g)).alias(g) for g, x in value.items()])
    model = WarningModel(shares, typical, hourly, shares.limit(0))  # the weights follow
    ready = _features(known, model, groups).select(*[f"{kind}_{g}" for g in groups for kind in ("outcome", "features")])
    ready = written(ready, "warning-features")  # each fit reads its columns several times
    fitted = []
    for g in groups:
        part = ready.where(F.col(f"outcome_{g}").isNotNull()).select(value[g].alias("label"), *[F.col(f"features_{g}")[k].alias(f) for k, f in enumerate(FEATURES)])
        if part.isEmpty():
            fitted.append((g, 0.0, [1.0, *[0.0] * (len(FEATURES) - 1)]))  # nothing to learn from: state the share
            continue
        found = LogisticRegression(regParam=0.001).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(part))
        fitted.append((g, float(found.intercept), [float(x) for x in found.coefficients]))
    model.weights = spark.createDataFrame(fitted, "risk_group string, intercept double, weights array<double>")
    return model


def warn(rows: DataFrame, model: WarningModel, limits: Mapping[str, float] = LIMITS) -> DataFrame:
    """(risk_group, station_id, ts, probability, outcome, constant) for every reading and group.

    ``constant`` is the station's share in the training period.  A higher limit never gets a
    higher probability than a lower one.
    """
    groups = sorted(limits, key=limits.get)
    weights = {r.risk_group: r for r in model.weights.collect()}  # one row per group
    chances: list[Column] = []
    for g in groups:
        score = F.lit(weights[g].intercept)
        for k, w in enumerate(weights[g].weights):
            score = score + F.lit(w) * F.col(f"features_{g}")[k]
        chance = 1 / (1 + F.exp(-score))
        chances.append(F.least(chance, chances[-1]) if chances else chance)
    each = [F.struct(F.lit(g).alias("risk_group"), p.alias("probability"), F.col(f"outcome_{g}").alias("outcome"), F.col(f"constant_{g}").alias("constant"))
            for g, p in zip(groups, chances)]
    return _features(rows, model, groups).select("station_id", "ts", F.inline(F.array(*each))) \
        .select("risk_group", "station_id", "ts", "probability", "outcome", "constant")


def warning_report(warnings: DataFrame) -> DataFrame:
    """Per group the mean squared error of the warnings, and that of always stating the station's share."""
    actual = F.col("outcome").cast("double")
    return warnings.where(F.col("outcome").isNotNull()).groupBy("risk_group").agg(
        F.count("*").alias("readings"), F.avg(F.pow(F.col("probability") - actual, 2)).alias("error"),
        F.avg(F.pow(F.col("constant") - actual, 2)).alias("error_constant"))
