"""Client behaviour jobs: clustering clients and flagging abnormal request rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstate.operators import behaviour
from tickstate.plans.activity import counted
from tickstate.sinks.tables import write_table
from tickstate.tables import new_work_dir


def client_clustering(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Cluster clients by volume, rate, time of day and symbol breadth (k-means, k=4).

    Output: per client its cluster and the features it was clustered on. Gateways
    end up apart from bots and people because of their volume and breadth.
    """
    work = new_work_dir(spark, "client_clustering")
    features = spark.read.parquet(write_table(behaviour.client_features(counted(spark, base)), f"{work}/features"))
    clustered, _ = behaviour.cluster_clients(features, k=k)
    return clustered


def request_rate_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Client minutes whose request count is far from that client's normal rate at that hour, floods and silences."""
    work = new_work_dir(spark, "request_rate_anomalies")
    per_minute = write_table(behaviour.minute_counts(counted(spark, base)), f"{work}/minutes")
    return behaviour.rate_anomalies(spark.read.parquet(per_minute))
