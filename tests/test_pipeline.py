"""The table-writing pipeline agrees with the lazy batch chain, and reruns are no-ops."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from flightlake.plans import jobs, refresh
from flightlake.plans.flights import FlightInputs, merged_silver, raw_events
from flightlake.plans.refresh import LayerPaths
from flightlake.operators import bronze
from flightlake.session import run_folder
from flightlake.sources import silver_table
from flightlake.sources.tables import table_path
from tests.oracle import rows

RUN_TIME = {"ingest_ts", "refreshed_at"}


def _stable(df):
    return rows(df.select(*[c for c in df.columns if c not in RUN_TIME]).collect())


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_merge_silver_table_equals_batch_chain(spark, root):
    expected = merged_silver(FlightInputs.load(spark, root))
    assert _stable(jobs.run_merge_silver(spark, root)) == _stable(expected)


def test_stream_merge_equals_batch_merge(spark, root):
    expected = merged_silver(FlightInputs.load(spark, root))
    assert _stable(jobs.run_stream_silver_merge(spark, root)) == _stable(expected)


def test_stream_merge_in_many_batches(spark, root, tmp_path):
    """Split the log into files consumed one per micro-batch, in any order; same Silver."""
    inp = FlightInputs.load(spark, root)
    log_dir = str(tmp_path / "log")
    inp.log.repartition(6).write.parquet(log_dir)
    paths = LayerPaths(run_folder(spark, "test-batches"))
    refresh.seed_silver(spark, inp.silver, paths, inp.contract)
    from flightlake.streaming import event_log, layers
    log = event_log.read_log_files(spark, log_dir, max_files_per_trigger=1)
    valid = bronze.valid_rows(bronze.parse_events(log, inp.contract), inp.contract)
    q = layers.start_silver_merge(spark, valid, paths.table("silver"), paths.table("silver_rejects"),
                                  paths.checkpoint("silver"), inp.contract)
    q.awaitTermination()
    from flightlake.sources.silver_table import read_silver
    got = read_silver(spark, paths.table("silver"), inp.contract)
    assert _stable(got) == _stable(merged_silver(inp))


def test_ingest_keeps_every_delivery_once(spark, root):
    inp = FlightInputs.load(spark, root)
    got = jobs.run_ingest_bronze(spark, root)
    assert _stable(got) == _stable(raw_events(inp))


def test_ingest_restart_resumes_without_loss_or_repeats(spark, root, tmp_path):
    inp = FlightInputs.load(spark, root)
    log_dir = str(tmp_path / "log")
    inp.log.repartition(4).write.parquet(log_dir)
    paths = LayerPaths(run_folder(spark, "test-restart"))
    first = refresh.ingest_bronze(spark, log_dir, paths, max_files_per_trigger=1)
    n_first = first.count()
    again = refresh.ingest_bronze(spark, log_dir, paths)
    assert again.count() == inp.log.count()
    assert again.select("eh_partition_id", "eh_offset").distinct().count() == again.count()
    assert n_first > 0


def test_refresh_layers_counts_and_noop_rerun(spark, root):
    inp = FlightInputs.load(spark, root)
    paths = LayerPaths(run_folder(spark, "test-refresh"))
    first = {r.layer: (r.rows, r.ok) for r in
             refresh.refresh_layers(spark, table_path(root, "flight_events"), inp.silver, paths, inp.contract, 0.01).collect()}
    raw = raw_events(inp)
    n_valid = bronze.valid_rows(raw, inp.contract).count()
    assert first["events_raw"][0] == inp.log.count()
    assert first["events_bronze_valid"][0] + first["events_quarantine"][0] == first["events_raw"][0]
    assert first["events_bronze_valid"][0] == n_valid
    assert first["silver"][0] == merged_silver(inp).count() == first["fact_flights"][0]
    second = {r.layer: (r.rows, r.ok) for r in
              refresh.refresh_layers(spark, table_path(root, "flight_events"), inp.silver, paths, inp.contract, 0.01).collect()}
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()}


def test_backfill_replays_only_the_range(spark, root):
    inp = FlightInputs.load(spark, root)
    window = inp.log.where((F.col("enqueued_time") >= F.lit("2024-02-01").cast("timestamp"))
                           & (F.col("enqueued_time") < F.lit("2024-03-01").cast("timestamp")))
    expected = merged_silver(FlightInputs(window, inp.silver, inp.contract))
    assert _stable(jobs.run_backfill_silver(spark, root)) == _stable(expected)


def test_blocked_deliveries_stay_out_of_silver(spark, root, tmp_path):
    """A failed gate holds on a rerun, and later clean deliveries don't carry the blocked ones in."""
    inp = FlightInputs.load(spark, root)
    log = str(tmp_path / "log")
    inp.log.repartition(3).write.parquet(log)
    paths = LayerPaths(run_folder(spark, "test-gate"))

    def run(share):
        return {r.layer: (r.rows, r.ok) for r in refresh.refresh_layers(spark, log, inp.silver, paths, inp.contract, share).collect()}

    first = run(0.0)
    assert first["silver"] == (inp.silver.count(), False) and first["fact_flights"] == (0, False)
    assert run(0.0) == first
    clean = inp.log.where("event_body like '%MONTH%'").limit(1).withColumn("event_offset", F.lit(10 ** 9).cast("long"))
    clean.write.mode("append").parquet(log)
    later = run(0.0)
    assert later["silver"] == first["silver"] and later["events_raw"][0] == first["events_raw"][0] + 1
    assert run(0.01)["silver"][0] == merged_silver(inp).count()


def test_replay_writes_nothing(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    first = _stable(jobs.run_merge_silver(spark, root, lake=lake))
    files = sorted(glob.glob(f"{lake}/tables/silver/**/*.parquet", recursive=True))
    assert _stable(jobs.run_merge_silver(spark, root, lake=lake)) == first
    assert sorted(glob.glob(f"{lake}/tables/silver/**/*.parquet", recursive=True)) == files


def test_interrupted_upsert_loses_no_row(spark, root, tmp_path, monkeypatch):
    """The run stops after an old partition is gone and before the new one is there."""
    inp = FlightInputs.load(spark, root)
    lake = str(tmp_path / "lake")
    refresh.seed_silver(spark, inp.silver, LayerPaths(lake), inp.contract)

    def stop(*args):
        shutil.rmtree(glob.glob(f"{lake}/tables/silver/month=*/day_of_month=*")[0])
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(silver_table, "apply_commit", stop)
        with pytest.raises(OSError):
            jobs.run_merge_silver(spark, root, lake=lake)
    assert _stable(jobs.run_merge_silver(spark, root, lake=lake)) == _stable(merged_silver(inp))


def test_second_ingest_into_a_lakehouse_resumes_its_checkpoint(spark, root, tmp_path):
    inp = FlightInputs.load(spark, root)
    data, lake = tmp_path / "data", str(tmp_path / "lake")
    inp.log.where("event_offset % 2 = 0").write.parquet(str(data / "flight_events.parquet"))
    for name in ("silver_flights", "contract_fields"):
        spark.read.parquet(table_path(root, name)).write.parquet(str(data / f"{name}.parquet"))
    half = jobs.run_ingest_bronze(spark, str(data), lake=lake).count()
    inp.log.where("event_offset % 2 = 1").write.mode("append").parquet(str(data / "flight_events.parquet"))
    whole = jobs.run_ingest_bronze(spark, str(data), lake=lake)
    assert 0 < half < whole.count()
    assert _stable(whole) == _stable(raw_events(inp))
