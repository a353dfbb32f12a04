"""Physical-plan properties the jobs rely on for speed at scale."""

from topwatch.plans import batch


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_record_is_parsed_once(spark, sf_small):
    plan = physical_plan(batch.kv_serving_rows(spark, sf_small))
    assert plan.count("from_json(") == 1
    assert "SortAggregate" not in plan


def test_four_families_come_from_one_expand_and_a_broadcast_lookup(spark, sf_small):
    plan = physical_plan(batch.kv_serving_rows(spark, sf_small))
    assert plan.count("Expand") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = physical_plan(batch.batch_offset_ranges(spark, sf_small))
    assert "offset:bigint" in plan
    assert "value:string" not in plan and "log_ts:timestamp" not in plan


def test_stored_positions_reach_the_scan(spark, sf_small):
    # Plans cut long lists of filters short unless told otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = physical_plan(batch.resume_from_offsets(spark, sf_small))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset," in plan[plan.index("PushedFilters") :]


def test_a_kpi_shuffles_only_the_columns_it_needs(spark, sf_small):
    plan = physical_plan(batch.daily_success_count(spark, sf_small))
    copies = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "offset#" in line)
    assert "money" not in copies and "minute" not in copies


def test_stored_totals_take_one_parse(spark, sf_small):
    assert physical_plan(batch.running_totals(spark, sf_small)).count("from_json(") == 1
