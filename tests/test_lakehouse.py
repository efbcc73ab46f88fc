"""A lakehouse that lasts over many runs: growth, reruns, new rules, compaction and files that are sent twice."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from flightlake.plans import jobs, refresh
from flightlake.plans.flights import FlightInputs, accepted_deliveries, merged_silver, raw_events
from flightlake.plans.refresh import LayerPaths
from flightlake.functions.typing import typed_spelled_int
from flightlake.operators import bronze, daily_mart, silver
from flightlake.sources import silver_table
from flightlake.sources.tables import read_table
from tests.oracle import rows

RUN_TIME = {"ingest_ts", "refreshed_at"}


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def stable(df):
    return rows(df.select(*[c for c in df.columns if c not in RUN_TIME]).collect())


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_delivery_is_parsed_once(spark, root):
    inp = FlightInputs.load(spark, root)
    assert plan_of(bronze.valid_rows(raw_events(inp), inp.contract)).count("from_json") == 1
    assert plan_of(jobs.run_top_carriers_by_delay(spark, root)).count("from_json") == 1


def test_fields_of_a_delivery_are_looked_up_in_one_expression(spark, root):
    inp = FlightInputs.load(spark, root)
    assert plan_of(raw_events(inp).select(*inp.contract.wire_fields)).count("element_at(") == 1


def test_months_of_an_ordered_log_are_spread_over_tasks(spark, tmp_path, monkeypatch):
    # deliveries made up for this test, all in one file
    log = spark.range(2000).selectExpr("0 partition_id", "id event_offset", "timestamp'2024-01-31 23:59:59' + make_interval(0, 0, 0, 0, 0, 0, id % 2) enqueued_time",
                                       "'' event_key", "'{}' event_body").coalesce(1)
    monkeypatch.setattr(refresh, "refresh_layers", lambda spark, *_: spark.createDataFrame([("silver", 0)], "layer string, rows int"))
    monkeypatch.setattr(refresh, "seed_silver", lambda *_: None)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh.refresh_by_month(spark, log, log, LayerPaths(str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for month in ("2024-01", "2024-02"):
        path = f"{tmp_path}/tables/event_log/month={month}"
        assert len(glob.glob(f"{path}/*.parquet")) > 1 and spark.read.parquet(path).count() == 1000


def test_upsert_reads_only_the_days_it_touches(spark, root, tmp_path):
    inp = FlightInputs.load(spark, root)
    path = str(tmp_path / "silver")
    silver_table.write_silver(inp.silver, path, inp.contract)
    few = inp.silver.where("month = 1 and day_of_month in (3, 4)")
    stored = silver_table.read_silver(spark, path, inp.contract)
    touched = stored.where(silver_table.partitions_of(few))
    assert stable(touched) == stable(few)
    assert "PartitionFilters: []" not in plan_of(touched)
    odd = spark.createDataFrame([(1, 3), (2, None), (13, 1)], "month int, day_of_month int")
    days = spark.createDataFrame([(1, 3), (1, 4), (4, None), (None, 1), (2, 31), (5, 40)], "month int, day_of_month int")
    assert rows(days.where(silver_table.partitions_of(odd)).collect()) == rows([(1, 3), (4, None), (None, 1), (5, 40)])


def test_new_field_reaches_versions_that_silver_already_holds(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    merged = jobs.run_merge_silver(spark, root, lake=lake)
    before = stable(merged)
    want = stable(jobs.run_promote_new_field(spark, root))
    assert stable(jobs.run_promote_new_field(spark, root, lake=lake)) == want and any(r[-1] for r in want)
    contract = FlightInputs.load(spark, root).contract
    assert stable(silver_table.read_silver(spark, f"{lake}/tables/silver", contract)) == before
    assert glob.glob(f"{lake}/tables/silver_commits/*") == []


def test_months_arrive_one_by_one(spark, root, tmp_path):
    inp = FlightInputs.load(spark, root)
    lake = str(tmp_path / "lake")
    growth = jobs.run_incremental_refresh(spark, root, lake=lake).collect()
    whole = refresh.refresh_layers(spark, os.path.join(root, "flight_events.parquet"), inp.silver,
                                   LayerPaths(str(tmp_path / "whole")), inp.contract, 1.0).collect()
    months = sorted({r.run_month for r in growth})
    last = {r.layer: r.rows_after for r in growth if r.run_month == months[-1]}
    assert last == {r.layer: r.rows for r in whole} and len(months) > 1 and len(growth) == 6 * len(months)
    by_run = {(r.run_month, r.layer): r for r in growth}
    for earlier, later in zip(months, months[1:]):
        assert all(by_run[later, layer].rows_before == by_run[earlier, layer].rows_after for layer in last)
    assert by_run[months[0], "silver"].rows_before == inp.silver.count() and by_run[months[0], "events_raw"].rows_before == 0
    stored = silver_table.read_silver(spark, f"{lake}/tables/silver", inp.contract)
    assert stable(stored) == stable(merged_silver(inp))
    again = jobs.run_incremental_refresh(spark, root, lake=lake).collect()
    assert all(r.rows_before == r.rows_after == last[r.layer] for r in again)


def test_a_stopped_series_of_refreshes_goes_on(spark, root, tmp_path, monkeypatch):
    lake, real, calls = str(tmp_path / "lake"), refresh.merge_passed_deliveries, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped")
        return real(*args)

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "merge_passed_deliveries", stop)
        with pytest.raises(OSError):
            jobs.run_incremental_refresh(spark, root, lake=lake)
    jobs.run_incremental_refresh(spark, root, lake=lake)
    inp = FlightInputs.load(spark, root)
    assert stable(silver_table.read_silver(spark, f"{lake}/tables/silver", inp.contract)) == stable(merged_silver(inp))
    assert stable(spark.read.parquet(f"{lake}/tables/events_raw").select(*raw_events(inp).columns)) == stable(raw_events(inp))


def test_csv_files_sent_twice_leave_each_flight_once(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    keys = FlightInputs.load(spark, root).contract.key_columns
    first = stable(jobs.run_load_csv_to_gold(spark, root, lake=lake).select(*keys))
    log = spark.read.parquet(f"{lake}/tables/event_log")
    inp = FlightInputs(log, read_table(spark, root, "silver_flights"), FlightInputs.load(spark, root).contract)
    wanted = accepted_deliveries(inp).select(*keys).union(inp.silver.select(*keys)).distinct()
    assert first == rows(wanted.collect()) and len(first) > inp.silver.count()
    again = jobs.run_load_csv_to_gold(spark, root, lake=lake)
    assert stable(again.select(*keys)) == first and again.select("refreshed_at").distinct().count() == 1
    progress = (spark.read.parquet(f"{lake}/tables/event_log").groupBy("partition_id")
                .agg(F.min("event_offset").alias("low"), F.max("event_offset").alias("high"), F.countDistinct("event_offset").alias("n")))
    assert all((r.low, r.high) == (0, r.n - 1) for r in progress.collect())


def test_compaction_keeps_rows_and_leaves_fewer_files(spark, root, tmp_path):
    inp = FlightInputs.load(spark, root)
    many, few = str(tmp_path / "many"), str(tmp_path / "few")
    silver = inp.silver.union(inp.silver.limit(1).withColumn("day_of_month", F.lit(None).cast("int")))
    silver.repartition(5).write.partitionBy("month", "day_of_month").parquet(many)
    report = silver_table.compact_silver(spark, many, few, inp.contract).collect()
    count = lambda path: len(glob.glob(f"{path}/**/*.parquet", recursive=True))
    assert sum(r.files_before for r in report) == count(many) > count(few) == sum(r.files_after for r in report) == len(report)
    assert sum(r.rows for r in report) == silver.count() and any(r.day_of_month is None for r in report)
    assert stable(silver_table.read_silver(spark, few, inp.contract)) == stable(silver.select(*silver_table.silver_columns(inp.contract)))
    small = silver_table.compact_silver(spark, many, str(tmp_path / "small"), inp.contract, target_bytes=1).collect()
    assert all(0 < r.files_after <= r.files_before for r in small)


def test_compaction_report_covers_the_merged_table(spark, root):
    report = jobs.run_silver_compaction_report(spark, root)
    assert report.agg(F.sum("rows")).first()[0] == merged_silver(FlightInputs.load(spark, root)).count()


def test_gold_is_rebuilt_from_a_stored_silver(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    jobs.run_backfill_silver(spark, root, lake=lake)
    stored = silver_table.read_silver(spark, f"{lake}/tables/silver", FlightInputs.load(spark, root).contract)
    fact = jobs.run_refresh_gold(spark, root, lake=lake)
    assert fact.count() == stored.count()
    assert spark.read.parquet(f"{lake}/tables/dim_airport").count() > 0


def test_withdrawn_deliveries_give_way_to_other_versions(spark, root, tmp_path):
    inp, lake = FlightInputs.load(spark, root), str(tmp_path / "lake")
    start, end = "2024-02-05 00:00:00", "2024-02-20 00:00:00"
    before = stable(merged_silver(inp))
    report = jobs.run_withdraw_deliveries(spark, root, start, end, lake=lake)
    rest = FlightInputs(inp.log.where(f"enqueued_time < timestamp'{start}' or enqueued_time >= timestamp'{end}'"), inp.silver, inp.contract)
    want = stable(merged_silver(rest))
    path = f"{lake}/tables/silver"
    assert stable(silver_table.read_silver(spark, path, inp.contract)) == want
    removed = report.where("action = 'removed'").count()
    assert removed == len(before) - len(want) > 0 and report.where("(restored_enqueued_time is null) <> (action = 'removed')").count() == 0
    assert spark.read.parquet(f"{lake}/tables/fact_flights").count() == len(want)
    assert stable(jobs.run_merge_silver(spark, root, lake=lake)) == before


def test_new_typing_rule_moves_and_mends_flights(spark, root, tmp_path):
    inp, lake = FlightInputs.load(spark, root), str(tmp_path / "lake")
    typed = silver.apply_contract(bronze.valid_rows(raw_events(inp), inp.contract), inp.contract, int_rule=typed_spelled_int)
    want = stable(silver.merge_rows(inp.silver, silver.accepted(typed, inp.contract), inp.contract).select(*silver_table.silver_columns(inp.contract)))
    assert stable(jobs.run_correct_silver_typing(spark, root, lake=lake)) == want != stable(merged_silver(inp))


@pytest.mark.parametrize("job", [jobs.run_correct_silver_typing, jobs.run_withdraw_deliveries])
def test_changes_to_a_merged_silver_parse_the_log_once(spark, root, monkeypatch, job):
    parse, calls = bronze.parse_events, []
    monkeypatch.setattr(bronze, "parse_events", lambda *args: calls.append(args) or parse(*args))
    job(spark, root)
    assert len(calls) == 1


def test_spelled_numbers(spark):
    cases = {"1,204": 1204, "1e2": 100, "5.00": 5, "0800": 800, "-7": -7, "100e-2": 1, " 12 ": 12, "5.7": None, "n/a": None, "NaN": None,
             "1,20": None, "12,345,678": 12345678, "3e9": None, "1e99": None, "": None, "-": None, "+1.50e1": 15, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.v for r in df.select("t", typed_spelled_int("t").alias("v")).collect()} == cases


def test_daily_mart_follows_silver_however_deliveries_are_cut(spark, root, tmp_path, monkeypatch):
    inp = FlightInputs.load(spark, root)
    paths = LayerPaths(str(tmp_path / "lake"))
    refresh.seed_silver(spark, inp.silver, paths, inp.contract)
    deliveries = accepted_deliveries(inp).checkpoint()
    late = F.pmod(F.xxhash64("eh_partition_id", "eh_offset"), F.lit(3)) == 0
    refresh.maintain_daily_mart(spark, deliveries.where(~late), paths, inp.contract)

    with monkeypatch.context() as stopped:
        def stop(*_):
            raise RuntimeError("stopped")
        stopped.setattr(refresh.daily_mart, "apply_changes", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.maintain_daily_mart(spark, deliveries.where(late), paths, inp.contract)

    want = stable(daily_mart.daily_figures(merged_silver(inp)))
    for again in (deliveries.limit(0), deliveries):
        assert stable(refresh.maintain_daily_mart(spark, again, paths, inp.contract)) == want
    assert stable(silver_table.read_silver(spark, paths.table("silver"), inp.contract)) == stable(merged_silver(inp))


def test_each_batch_replaces_the_version_before_it(spark, root):
    inp = FlightInputs.load(spark, root)
    changes = daily_mart.changes_by_batch(accepted_deliveries(inp), inp.silver, inp.contract).groupBy("batch").agg(
        F.count_if(F.col("before").isNull()).alias("inserted"), F.count_if(F.col("before").isNotNull()).alias("updated"))
    merges = jobs.run_merge_batch_metrics(spark, root).where("inserted + updated > 0").select("day", "inserted", "updated")
    assert stable(changes) == stable(merges)
