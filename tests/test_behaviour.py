"""Clustering and anomaly jobs checked against brute-force recomputation."""

from datetime import datetime, timedelta, timezone

import numpy as np

from tickstate.operators import behaviour
from tickstate.plans.activity import counted


def test_each_client_gets_its_nearest_centre(spark, medium):
    feats = behaviour.client_features(counted(spark, medium))
    clustered, model = behaviour.cluster_clients(feats, k=4)
    pdf = clustered.toPandas()
    assert pdf["source_ip"].is_unique and len(pdf) == feats.count()
    scaler, kmeans = model.stages[1], model.stages[2]
    x = pdf[behaviour.FEATURES].to_numpy(dtype=float)
    z = (x - scaler.mean.toArray()) / np.where(scaler.std.toArray() > 0, scaler.std.toArray(), 1.0)
    centres = np.array([c for c in kmeans.clusterCenters()])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == pdf["cluster"].to_numpy()).mean() > 0.99
    assert abs(pdf[[f"band_{i}" for i in range(behaviour.DAY_BANDS)]].sum(axis=1) - 1).max() < 1e-9


def test_gateways_bots_and_people_end_up_apart(spark):
    # Made-up clients: gateways ask for many stocks all day, bots poll two stocks, people ask a little in the daytime.
    rows = []
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    for day in range(3):
        for minute in range(0, 1440, 10):
            at = start + timedelta(days=day, minutes=minute)
            rows += [(f"gateway{g}", f"{(minute * 7 + i * 31 + g) % 500}.HK", at) for g in range(3) for i in range(20)]
            rows += [(f"bot{b}", f"{i}.HK", at) for b in range(4) for i in range(2)]
        rows += [(f"person{p}", f"{(p + i) % 9}.HK", start + timedelta(days=day, hours=9 + i, minutes=p)) for p in range(8) for i in range(6)]
    events = spark.createDataFrame(rows, "source_ip string, stock_code string, timestamp timestamp")
    clustered, _ = behaviour.cluster_clients(behaviour.client_features(events), k=3)
    groups = {}
    for r in clustered.collect():
        groups.setdefault(r["source_ip"].rstrip("0123456789"), set()).add(r["cluster"])
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == 3


def test_floods_and_silences_are_flagged_and_steady_traffic_is_not(spark):
    # Made-up counts: two clients at about 21 messages a minute from 9 to 11 on five days, one of them
    # silent for 20 minutes; a third is silent but for half an hour at 100 a minute.
    day = 20514 * 1440
    busy = [(d, m) for d in range(5) for m in range(540, 660)]
    rows = [("steady", day + d * 1440 + m, 20 + m % 3) for d, m in busy]
    rows += [("gap", day + d * 1440 + m, 20 + m % 3) for d, m in busy if not (d == 3 and 600 <= m < 620)]
    rows += [("flood", day + 2 * 1440 + m, 100) for m in range(550, 580)]
    df = spark.createDataFrame(rows, "source_ip string, minute_no long, messages long")
    got = sorted((r["source_ip"], int(r["minute"].timestamp()) // 60, r["messages"]) for r in behaviour.rate_anomalies(df).collect())
    assert got == [("flood", day + 2 * 1440 + m, 100) for m in range(550, 580)] + [("gap", day + 3 * 1440 + m, 0) for m in range(600, 620)]
    assert behaviour.rate_anomalies(df.limit(0)).count() == 0
    # One message dated 1970 changes nothing.
    stray = df.unionByName(spark.createDataFrame([("steady", 5, 1)], df.schema))
    again = {(r["source_ip"], int(r["minute"].timestamp()) // 60) for r in behaviour.rate_anomalies(stray).collect()}
    assert again == {(c, m) for c, m, _ in got}


def test_rate_anomalies_against_a_dense_count(spark, small):
    per_minute = behaviour.minute_counts(counted(spark, small))
    pdf = per_minute.toPandas()
    first, last = int(pdf["minute_no"].min()), int(pdf["minute_no"].max())
    minutes = np.arange(first, last + 1)
    hours, expected = minutes // 60, set()
    for client, rows in pdf.groupby("source_ip"):
        n = np.zeros(len(minutes))
        n[rows["minute_no"].to_numpy() - first] = rows["messages"]
        for h in np.unique(hours):
            others = n[(hours % 24 == h % 24) & (hours != h)]
            if len(others):
                score = (n - others.mean()) / np.sqrt(max(others.var(), others.mean()) + 1)
                expected |= {(client, int(m)) for m in minutes[(hours == h) & (np.abs(score) > 1.5)]}
    got = behaviour.rate_anomalies(per_minute, z=1.5).collect()
    assert expected and {(r["source_ip"], int(r["minute"].timestamp()) // 60) for r in got} == expected
    assert len(got) == len(expected)
