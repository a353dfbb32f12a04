"""Laws that hold between the KPI families on the shared tables."""

from pyspark.sql import functions as F

from topwatch.plans import batch


def _by_day(df, *cols):
    return {r["day"]: tuple(r[c] for c in cols) for r in df.groupBy("day").agg(*[F.sum(c).alias(c) for c in cols]).collect()}


def test_families_roll_up_to_daily(spark, odd_dir):
    daily = {r["day"]: r for r in batch.kpi_daily(spark, odd_dir).collect()}
    hourly = _by_day(batch.kpi_hourly(spark, odd_dir), "total", "success")
    minute = _by_day(batch.kpi_minute(spark, odd_dir), "success", "money")
    province = _by_day(batch.kpi_province(spark, odd_dir), "success")
    for day, d in daily.items():
        assert d["success"] <= d["total"]
        assert hourly[day] == (d["total"], d["success"])
        assert minute[day][0] == d["success"] and abs(minute[day][1] - d["money"]) < 1e-6
        assert province[day] == (d["success"],)


def test_positions_split_into_facts_other_and_rejects(spark, odd_dir):
    positions = spark.read.parquet(f"{odd_dir}/recharge_log.parquet").select("topic", "partition", "offset").distinct().count()
    facts = batch.recharge_facts(spark, odd_dir).count()
    rejects = batch.recharge_rejects(spark, odd_dir).count()
    decoded = batch.json_decode(spark, odd_dir)
    recharge = batch.service_filter(spark, odd_dir).count()
    other = decoded.where("parse_ok AND serviceName IS NOT NULL").count() - recharge
    assert positions == facts + rejects + other
    assert decoded.count() == positions
