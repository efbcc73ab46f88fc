"""Jobs write the tables they promise, and those tables read back right."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from flightlake.operators import bronze
from flightlake.plans import jobs, refresh
from flightlake.plans.flights import FlightInputs, merged_silver, raw_events
from flightlake.plans.refresh import LayerPaths
from flightlake.session import run_folder, shared_root
from tests.oracle import rows


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def _latest_run(spark, job):
    runs = glob.glob(os.path.join(shared_root(spark), "runs", f"{job}-*"))
    return max(runs, key=os.path.getmtime)


def _written(spark, job, table):
    """The table that the latest run of ``job`` left."""
    return spark.read.parquet(os.path.join(_latest_run(spark, job), table))


def test_validation_stores_both_tables_and_counts(spark, root):
    raw = raw_events(FlightInputs.load(spark, root))
    verdicts = jobs.run_validate_bronze(spark, root)
    valid = _written(spark, "validate_bronze", "tables/events_bronze_valid")
    held = _written(spark, "validate_bronze", "tables/events_quarantine")
    assert valid.columns == raw.columns
    assert held.columns == raw.columns + ["quarantine_reason", "quarantine_ts"]
    assert held.where("quarantine_reason is null or quarantine_ts is null").count() == 0
    lineage = ["eh_partition_id", "eh_offset"]
    assert rows(verdicts.select(*lineage).collect()) == rows(raw.select(*lineage).collect())
    assert verdicts.where("is_valid").count() == valid.count() == bronze.valid_rows(raw).count()
    counts = _written(spark, "validate_bronze", "tables/expectation_metrics")
    assert rows(counts.collect()) == rows(bronze.expectation_metrics(raw).collect())


def test_rejects_are_stored_with_typed_columns(spark, root):
    listed = jobs.run_silver_rejects(spark, root)
    stored = _written(spark, "silver_rejects", "tables/silver_rejects")
    assert stored.count() == listed.count()
    assert {"month", "origin_code", "dest_code", "eh_offset", "missing_fields"} <= set(stored.columns)
    assert dict(stored.dtypes)["month"] == "int"


def test_promotion_widens_stored_silver_and_leaves_gold_alone(spark, root):
    inp = FlightInputs.load(spark, root)
    keys = inp.contract.key_columns
    promoted = jobs.run_promote_new_field(spark, root)
    assert rows(promoted.select(*keys).collect()) == rows(merged_silver(inp).select(*keys).collect())
    stored = _written(spark, "promote_new_field", "tables/silver")
    assert stored.count() == promoted.count()
    assert not os.path.exists(os.path.join(_latest_run(spark, "promote_new_field"), "tables", "fact_flights"))


def test_published_events_join_the_log_that_ingest_reads(spark, root, tmp_path):
    log = str(tmp_path / "log")
    FlightInputs.load(spark, root).log.write.parquet(log)
    before = spark.read.parquet(log).count()
    sent = jobs.run_publish_csv_events(spark, root, log_folder=log).count()
    sent += jobs.run_publish_csv_events(spark, root, log_folder=log).count()
    raw = refresh.ingest_bronze(spark, log, LayerPaths(run_folder(spark, "test-publish")))
    assert sent > 0 and raw.count() == before + sent
    assert raw.select("eh_partition_id", "eh_offset").distinct().count() == raw.count()


def test_oversize_records_are_counted_by_file(spark, root):
    every = jobs.run_publish_csv_events(spark, root).count()
    assert _written(spark, "publish_csv_events", "skipped_counts").count() == 0
    assert jobs.run_publish_csv_events(spark, root, max_bytes=1).count() == 0
    assert _written(spark, "publish_csv_events", "skipped_counts").agg(F.sum("skipped")).first()[0] == every


def test_renamed_field_is_repaired_into_silver(spark, root):
    """Deliveries that carry ORIGIN under its new name end up as if it had never been renamed."""
    inp = FlightInputs.load(spark, root)
    renamed = F.col("event_body").contains('"ORIGIN_CODE"') & ~F.col("event_body").contains('"ORIGIN"')
    body = F.when(renamed, F.replace("event_body", F.lit('"ORIGIN_CODE"'), F.lit('"ORIGIN"'))).otherwise(F.col("event_body"))
    want = merged_silver(FlightInputs(inp.log.withColumn("event_body", body), inp.silver, inp.contract))
    stable = [c for c in want.columns if c not in ("ingest_ts", "refreshed_at")]
    repaired = jobs.run_repair_renamed_field(spark, root)
    assert rows(repaired.select(stable).collect()) == rows(want.select(stable).collect())
    recovered = _written(spark, "repair_renamed_field", "tables/recovered")
    assert 0 < recovered.count() <= inp.log.where(renamed).count()
    assert _written(spark, "repair_renamed_field", "tables/fact_flights").count() == repaired.count()
