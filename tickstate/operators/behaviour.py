"""Client behaviour: features, clustering and request-rate anomalies.

Clients differ by volume, time of day and breadth of interest: gateways forward
many clients' requests around the clock, bots poll a fixed list at a steady rate,
people ask for a few stocks during the day. Features are aggregated per client
with map-side combining; the models are Spark ML's distributed estimators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstate.functions import utc_date, utc_hour, utc_minute

# Six four-hour bands of the UTC day used as time-of-day features.
DAY_BANDS = 6
# A day with fewer messages than this share of the busiest day is no day of the feed.
MIN_DAY_SHARE = 0.001
FEATURES = ["log_messages", "log_symbols", "log_rate", "active_minute_share"] + [f"band_{i}" for i in range(DAY_BANDS)]


def client_features(counted: DataFrame) -> DataFrame:
    """Per client: volume, breadth, rate and the share of its messages in each band of the day."""
    events = counted.filter(F.col("source_ip").isNotNull()).select(
        "source_ip", "stock_code", "timestamp",
        F.floor(utc_hour("timestamp") / (24 // DAY_BANDS)).alias("_band"), utc_minute("timestamp").alias("_minute"),
    )
    per_band = events.groupBy("source_ip").pivot("_band", list(range(DAY_BANDS))).agg(F.count(F.lit(1)))
    totals = events.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("stock_code").alias("symbols"),
        F.count_distinct("_minute").alias("active_minutes"),
        F.count_distinct(utc_date("timestamp")).alias("active_days"),
    )
    feats = totals.join(per_band, "source_ip")
    cols = [
        F.log1p("messages").alias("log_messages"), F.log1p("symbols").alias("log_symbols"),
        F.log1p(F.col("messages") / F.col("active_minutes")).alias("log_rate"),
        (F.col("active_minutes") / (F.col("active_days") * F.lit(1440.0))).alias("active_minute_share"),
    ]
    cols += [(F.coalesce(F.col(str(i)), F.lit(0)) / F.col("messages")).alias(f"band_{i}") for i in range(DAY_BANDS)]
    return feats.select("source_ip", "messages", "symbols", "active_minutes", *cols)


def cluster_clients(features: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, object]:
    """K-means on standardised features; returns (clients with ``cluster``, fitted pipeline model)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    out = model.transform(features).drop("_raw", "_features")
    return out.withColumn("cluster", F.col("cluster").cast("int")), model


def minute_counts(counted: DataFrame) -> DataFrame:
    """Messages per client and minute with any; ``minute_no`` counts the minutes since 1970 (UTC)."""
    return counted.filter(F.col("source_ip").isNotNull()).groupBy(
        "source_ip", F.floor(F.unix_seconds("timestamp") / 60).alias("minute_no")
    ).agg(F.count(F.lit(1)).alias("messages"))


def rate_anomalies(per_minute: DataFrame, z: float = 4.0) -> DataFrame:
    """Client minutes with far more or far fewer messages than the client's normal rate at that hour.

    ``per_minute`` comes from :func:`minute_counts`; store it first, as it is read several
    times. The normal rate of a client, day and UTC hour is learned from the same hour of
    all *other* days, silent minutes counting as zero, so an anomaly never raises its own
    baseline. The variance is at least that of random arrivals (the mean), plus one, so that a
    few messages of a quiet client are no anomaly. A minute is flagged when it lies more than
    ``z`` standard deviations above or below the mean; silent minutes have ``messages`` 0.
    Days with under ``MIN_DAY_SHARE`` of the busiest day's messages are left out: a few messages with a wrong date
    must not turn the years between into silence. A feed of a single day has no other days and gives no rows.
    """
    day_no = F.floor(F.col("minute_no") / 1440)
    per_day = {r["day"]: r["n"] for r in per_minute.groupBy(day_no.alias("day")).agg(F.sum("messages").alias("n")).collect()}
    days = [d for d, n in per_day.items() if n >= MIN_DAY_SHARE * max(per_day.values())]
    per_minute = per_minute.filter(day_no.isin(days))
    first, last = per_minute.agg(F.min("minute_no"), F.max("minute_no")).first()
    first, last = first or 0, last or 0
    # Minutes that the feed covers in each hour of the day, over all its days.
    covered = [sum(max(0, min(last, d * 1440 + h * 60 + 59) - max(first, d * 1440 + h * 60) + 1) for d in days) for h in range(24)]
    covered_minutes = F.get(F.array(*[F.lit(n) for n in covered]), F.col("hour"))
    from_minute = F.greatest(F.lit(first), F.col("hour_no") * 60)
    to_minute = F.least(F.lit(last), F.col("hour_no") * 60 + 59)

    def scored(rows: DataFrame) -> DataFrame:
        others = covered_minutes - (to_minute - from_minute + 1)
        mean = F.when(others > 0, (F.col("_all") - F.coalesce("_sum", F.lit(0))) / others)
        square = (F.col("_all_squares") - F.coalesce("_squares", F.lit(0))) / F.nullif(others, F.lit(0))
        return rows.withColumn("expected", mean).withColumn(
            "stddev", F.sqrt(F.greatest(square - F.col("expected") * F.col("expected"), F.col("expected")) + 1)
        ).withColumn("z_score", (F.col("messages") - F.col("expected")) / F.col("stddev"))

    hour_of_day = (F.col("hour_no") % 24).cast("int").alias("hour")
    minutes = per_minute.select("*", F.floor(F.col("minute_no") / 60).alias("hour_no"))
    hours = minutes.groupBy("source_ip", "hour_no").agg(
        F.sum("messages").alias("_sum"), F.sum(F.col("messages") * F.col("messages")).alias("_squares")
    )
    usual = hours.groupBy("source_ip", hour_of_day).agg(F.sum("_sum").alias("_all"), F.sum("_squares").alias("_all_squares"))
    active = scored(minutes.join(hours, ["source_ip", "hour_no"]).withColumn("hour", hour_of_day).join(usual, ["source_ip", "hour"]))

    # Silence can only stand out where the mean exceeds z squared, so only those hours are filled with their silent minutes.
    busy = usual.filter(F.col("_all") > (covered_minutes - 60) * (z * z))
    busy = busy.withColumn("_day", F.explode(F.lit(days).cast("array<long>"))).withColumn("hour_no", F.col("_day") * 24 + F.col("hour")).drop("_day")
    busy = busy.filter(F.col("hour_no").between(first // 60, last // 60))
    silent = scored(busy.join(hours, ["source_ip", "hour_no"], "left").withColumn("messages", F.lit(0).cast("long")))
    silent = silent.filter(F.col("z_score") < -z).withColumn(
        "minute_no", F.explode(F.sequence(from_minute.cast("long"), to_minute.cast("long")))
    ).join(per_minute.select("source_ip", "minute_no"), ["source_ip", "minute_no"], "left_anti")

    columns = ["source_ip", F.timestamp_seconds(F.col("minute_no") * 60).alias("minute"), "hour", "messages",
               "expected", "stddev", "z_score"]
    return active.filter(F.abs("z_score") > z).select(*columns).unionByName(silent.select(*columns))
