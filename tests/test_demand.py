"""The demand cube against exact counts, and summaries that grow by a day."""

from conftest import duckdb_rows, rows_of
from pyspark.sql import functions as F

from tickstate.operators import demand
from tickstate.plans import activity, history_sql


def test_cube_counts_exactly_and_estimates_clients(spark, odd, medium):
    for folder in (odd, medium):
        exact = {r[:7]: r[7] for r in duckdb_rows(history_sql.REQUEST_DEMAND_CUBE_SQL, folder)}
        found = {tuple(r)[:7]: r["clients_est"] for r in activity.request_demand_cube(spark, folder).collect()}
        assert found.keys() == exact.keys()
        errors = sorted(abs(found[k] - n) / n if n else float(found[k]) for k, n in exact.items())
        assert errors[-1] <= 0.15 and errors[int(len(errors) * 0.95)] <= 0.05


def test_a_later_day_joins_the_stored_summaries(spark, small, tmp_path):
    log, path = spark.read.parquet(f"{small}/quote_requests.parquet"), str(tmp_path / "days")
    last = log.agg(F.to_date(F.max("requested_at"))).first()[0]
    for part in (log.filter(F.to_date("requested_at") < last), log.filter(F.to_date("requested_at") == last)):
        demand.daily_summaries(part).write.partitionBy("day").mode("append").parquet(path)
    grown = demand.demand_cube(spark.read.schema(demand.SUMMARIES).parquet(path))
    assert rows_of(grown) == rows_of(demand.demand_cube(demand.daily_summaries(log)))
    assert demand.demand_cube(demand.daily_summaries(log.limit(0))).count() == 0
