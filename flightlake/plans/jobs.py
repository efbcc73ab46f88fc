"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler (or a notebook) calls.  Each loads the
Parquet tables it needs from ``root`` and returns the result DataFrame; jobs
that write tables use a fresh run folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightlake.functions.typing import typed_spelled_int
from flightlake.operators import analytics as A
from flightlake.contract import Field, LINEAGE
from flightlake.operators import aircraft, bronze, cadence, connections, drift, gold, health, layout, models, network, replay, silver
from flightlake.plans.flights import (FlightInputs, accepted_deliveries, gold_fact, merged_silver,
                                      raw_events, typed_valid)
from pyspark.sql import functions as F

from flightlake.plans import refresh
from flightlake.plans.refresh import LayerPaths
from flightlake.session import ensure_utc, run_folder, shared_root
from flightlake.sources import silver_table
from flightlake.sources import ontime_csv
from flightlake.sources.tables import read_contract, read_table, table_path
from flightlake.streaming import event_log, layers, monitors


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return gold_fact(FlightInputs.load(spark, root))


def run_top_carriers_by_delay(spark, root): return A.top_carriers_by_delay(_fact(spark, root))
def run_busiest_routes(spark, root): return A.busiest_routes(_fact(spark, root))
def run_weekday_delays(spark, root): return A.weekday_delays(_fact(spark, root))
def run_route_cancellation_rates(spark, root): return A.route_cancellation_rates(_fact(spark, root))
def run_cumulative_cancellations(spark, root): return A.cumulative_cancellations(_fact(spark, root))
def run_delay_attribution(spark, root): return A.delay_attribution(_fact(spark, root))
def run_worst_flights_per_route(spark, root): return A.worst_flights_per_route(_fact(spark, root))
def run_daily_delay_change(spark, root): return A.daily_delay_change(_fact(spark, root))
def run_steady_route_delay_change(spark, root): return A.steady_route_delay_change(_fact(spark, root))
def run_calendar_delay_change(spark, root): return A.calendar_delay_change(_fact(spark, root))
def run_routes_worse_than_network(spark, root): return A.routes_worse_than_network(_fact(spark, root))
def run_routes_worse_than_weighted_network(spark, root): return A.routes_worse_than_weighted_network(_fact(spark, root))
def run_distance_cohorts(spark, root): return A.distance_cohorts(_fact(spark, root))
def run_route_scorecard(spark, root): return A.route_scorecard(_fact(spark, root))
def run_carrier_monthly_scorecard(spark, root): return A.carrier_monthly_scorecard(_fact(spark, root))
def run_airport_departure_performance(spark, root): return A.airport_departure_performance(_fact(spark, root))
def run_cancellation_code_breakdown(spark, root): return A.cancellation_code_breakdown(_fact(spark, root))
def run_time_block_delays(spark, root): return A.time_block_delays(_fact(spark, root))
def run_delay_cause_by_carrier(spark, root): return A.delay_cause_by_carrier(_fact(spark, root))
def run_airborne_recovery_by_route(spark, root): return A.airborne_recovery_by_route(_fact(spark, root))
def run_weekly_on_time_trend(spark, root): return A.weekly_on_time_trend(_fact(spark, root))
def run_median_delay_by_route(spark, root): return A.median_delay_by_route(_fact(spark, root))
def run_approx_delay_quantiles(spark, root): return A.approx_delay_quantiles(_fact(spark, root))
def run_approx_distinct_tails(spark, root): return A.approx_distinct_tails(_fact(spark, root))
def run_dim_carrier(spark, root): return gold.dim_carrier(_fact(spark, root))
def run_dim_date(spark, root): return gold.dim_date(_fact(spark, root))
def run_dim_airport(spark, root): return gold.dim_airport(merged_silver(FlightInputs.load(spark, root)))


def run_tail_daily_utilization(spark, root): return aircraft.tail_daily_utilization(_fact(spark, root))
def run_late_aircraft_chains(spark, root): return aircraft.late_aircraft_chains(_fact(spark, root))
def run_rotation_breaks(spark, root): return aircraft.rotation_breaks(_fact(spark, root))


# Bronze checks -------------------------------------------------------------

def _inputs(spark, root) -> FlightInputs:
    return FlightInputs.load(spark, root)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_validate_bronze(spark, root):
    """Split the deliveries into a valid and a quarantine table; returns every delivery's verdict.

    The passes and failures of each expectation are written beside the two tables.
    """
    inp, paths = _inputs(spark, root), _lake(spark, "validate_bronze")
    raw = raw_events(inp)
    valid = _stored(bronze.valid_rows(raw, inp.contract), paths.table("events_bronze_valid"))
    held = _stored(bronze.quarantine(raw, inp.contract), paths.table("events_quarantine"))
    judged = valid.select("*", F.lit(True).alias("is_valid")).unionByName(
        held.withColumn("is_valid", F.lit(False)), allowMissingColumns=True)
    _stored(bronze.expectation_metrics(judged, inp.contract), paths.table("expectation_metrics"))
    return judged.select("eh_partition_id", "eh_offset", "is_valid", "quarantine_reason", "quarantine_ts")


def run_expectation_metrics(spark, root):
    inp = _inputs(spark, root)
    return bronze.expectation_metrics(raw_events(inp), inp.contract)


def _quarantined(inp: FlightInputs) -> DataFrame:
    return bronze.quarantine(raw_events(inp), inp.contract)


def run_quarantine_triage(spark, root):
    return bronze.quarantine_triage(_quarantined(_inputs(spark, root)))


def run_quarantine_reason_codes(spark, root):
    inp = _inputs(spark, root)
    return bronze.quarantine_reason_codes(_quarantined(inp), inp.contract)


def run_silver_rejects(spark, root):
    """Write valid deliveries that fail typing to ``silver_rejects``; returns what each one lacks."""
    inp, paths = _inputs(spark, root), _lake(spark, "silver_rejects")
    rejects = _stored(silver.rejects(typed_valid(inp), inp.contract), paths.table("silver_rejects"))
    return rejects.select("eh_partition_id", "eh_offset", "missing_fields")


def run_day_of_month_check(spark, root):
    return replay.day_of_month_check(merged_silver(_inputs(spark, root)))


def run_replay_audit(spark, root):
    inp = _inputs(spark, root)
    return replay.replay_audit(accepted_deliveries(inp), inp.contract)


def run_correction_history(spark, root):
    inp = _inputs(spark, root)
    return replay.correction_history(accepted_deliveries(inp), inp.silver, inp.contract)


def run_late_delivery_profile(spark, root):
    return replay.late_delivery_profile(accepted_deliveries(_inputs(spark, root)))


# Drift ----------------------------------------------------------------------

def run_observed_schema(spark, root):
    return drift.observed_schema(_inputs(spark, root).log)


def run_detect_drift(spark, root):
    inp = _inputs(spark, root)
    return drift.detect_drift(inp.log, inp.contract)


def run_drift_gate(spark, root):
    inp = _inputs(spark, root)
    return drift.drift_gate(drift.detect_drift(inp.log, inp.contract), inp.contract, 0.0)


def run_cast_failure_counts(spark, root):
    inp = _inputs(spark, root)
    return drift.cast_failure_counts(raw_events(inp), inp.contract)


# Health ---------------------------------------------------------------------

def run_layer_counts(spark, root):
    inp = _inputs(spark, root)
    raw = raw_events(inp)
    return health.layer_counts(raw, bronze.required_present(inp.contract), merged_silver(inp, raw), inp.silver)


def run_bronze_freshness(spark, root):
    return health.bronze_freshness(_inputs(spark, root).log)


def run_quarantine_growth(spark, root):
    inp = _inputs(spark, root)
    return health.quarantine_growth(bronze.validate(raw_events(inp), inp.contract))


def _runs(spark, root):
    ensure_utc(spark)
    return read_table(spark, root, "workflow_runs")


def run_layer_order(spark, root): return health.layer_order(_runs(spark, root))
def run_workflow_run_health(spark, root): return health.workflow_run_health(_runs(spark, root))
def run_long_running_tasks(spark, root): return health.long_running_tasks(_runs(spark, root))


# Table-writing jobs -----------------------------------------------------------

def _log(root: str) -> str:
    return table_path(root, "flight_events")


def _lake(spark, job: str, lake: str | None = None) -> LayerPaths:
    """The lakehouse folder ``lake``, whose tables and checkpoints go on; by default a new one."""
    shared_root(spark)
    return LayerPaths(lake or run_folder(spark, job))


def run_ingest_bronze(spark, root, lake: str | None = None):
    """Stream what the log holds beyond the checkpoint into ``events_raw`` and return the table."""
    inp = _inputs(spark, root)
    return refresh.ingest_bronze(spark, _log(root), _lake(spark, "ingest_bronze", lake), inp.contract)


def _seeded(spark, root, job: str, lake: str | None = None):
    """The inputs, and a lakehouse whose Silver starts from ``silver_flights`` if it has none."""
    inp = _inputs(spark, root)
    paths = _lake(spark, job, lake)
    refresh.seed_silver(spark, inp.silver, paths, inp.contract)
    return inp, paths


def _merged(spark, root, job: str, lake: str | None = None):
    """The inputs, a lakehouse whose Silver has every accepted delivery, and the valid deliveries, parsed once and stored."""
    inp, paths = _seeded(spark, root, job, lake)
    parsed = bronze.valid_rows(raw_events(inp), inp.contract).select(*inp.contract.wire_fields, *LINEAGE)
    valid = _stored(parsed, os.path.join(run_folder(spark, "valid_deliveries"), "rows"))
    typed = silver.apply_contract(valid, inp.contract)
    silver.rejects(typed, inp.contract).write.mode("overwrite").parquet(paths.table("silver_rejects"))
    silver_table.upsert(spark, paths.table("silver"), silver.accepted(typed, inp.contract), inp.contract)
    return inp, paths, valid


def run_merge_silver(spark, root, lake: str | None = None):
    """Upsert every accepted delivery into the lakehouse's Silver table."""
    inp, paths, _ = _merged(spark, root, "merge_silver", lake)
    return silver_table.read_silver(spark, paths.table("silver"), inp.contract)


def run_backfill_silver(spark, root, start="2024-02-01 00:00:00", end="2024-03-01 00:00:00",
                        lake: str | None = None):
    """Replay deliveries enqueued in [start, end) into Silver through validation, typing and merge."""
    inp, paths = _seeded(spark, root, "backfill_silver", lake)
    window = inp.log.where((F.col("enqueued_time") >= F.lit(start).cast("timestamp"))
                           & (F.col("enqueued_time") < F.lit(end).cast("timestamp")))
    replay_inp = FlightInputs(window, inp.silver, inp.contract)
    silver_table.upsert(spark, paths.table("silver"), accepted_deliveries(replay_inp), inp.contract)
    return silver_table.read_silver(spark, paths.table("silver"), inp.contract)


def run_stream_silver_merge(spark, root, lake: str | None = None):
    """Log -> validation -> per-micro-batch Silver upsert, as one streaming chain."""
    inp, paths = _seeded(spark, root, "stream_silver_merge", lake)
    log = event_log.read_log_files(spark, _log(root))
    valid = bronze.valid_rows(bronze.parse_events(log, inp.contract), inp.contract)
    q = layers.start_silver_merge(spark, valid, paths.table("silver"), paths.table("silver_rejects"),
                                  paths.checkpoint("silver"), inp.contract)
    q.awaitTermination()
    return silver_table.read_silver(spark, paths.table("silver"), inp.contract)


def run_refresh_gold(spark, root, lake: str | None = None):
    """Rebuild Gold from the lakehouse's Silver table, or from a merge of the log, and return the fact table."""
    inp = _inputs(spark, root)
    paths = _lake(spark, "refresh_gold", lake)
    stored = lake and silver_table.exists(spark, paths.table("silver"))
    merged = silver_table.read_silver(spark, paths.table("silver"), inp.contract) if stored else merged_silver(inp)
    return refresh.refresh_gold(spark, merged, paths, inp.contract)


def run_refresh_layers(spark, root, lake: str | None = None):
    """The whole refresh of a lakehouse; one row count per layer."""
    inp = _inputs(spark, root)
    return refresh.refresh_layers(spark, _log(root), inp.silver, _lake(spark, "refresh_layers", lake),
                                  inp.contract, max_share=0.01)


# Raw CSV files ---------------------------------------------------------------

def _lines(spark, root):
    ensure_utc(spark)
    return read_table(spark, root, "ontime_csv")


def run_csv_records(spark, root):
    return ontime_csv.csv_records(_lines(spark, root), read_contract(spark, root))


def run_csv_header_check(spark, root):
    return ontime_csv.header_check(_lines(spark, root), read_contract(spark, root))


def run_publish_csv_events(spark, root, max_bytes: int = 1_000_000, log_folder: str | None = None):
    """Append CSV records as JSON events to ``log_folder`` (default: a new one); returns them.

    Oversize records are left out: their files, rows and sizes go to the run's ``skipped``
    table, and their number by file to ``skipped_counts``.
    """
    base = run_folder(spark, "publish_csv_events")
    events = ontime_csv.encode_events(_lines(spark, root)).checkpoint(eager=True)
    ok, skipped = ontime_csv.split_unsendable(events, max_bytes)
    ontime_csv.append_to_log(ok, log_folder or os.path.join(base, "event_log"))
    left_out = _stored(skipped.select("file_name", "row_num", "body_bytes"), os.path.join(base, "skipped"))
    _stored(left_out.groupBy("file_name").agg(F.count(F.lit(1)).alias("skipped")), os.path.join(base, "skipped_counts"))
    return ok


# Layout and monitors ------------------------------------------------------------

def run_preview_table(spark, root, table: str = "flight_events", n: int = 5):
    ensure_utc(spark)
    return layout.preview_table(read_table(spark, root, table), n)


def run_compact_and_cluster(spark, root, cluster_by=("partition_id", "enqueued_time"), n_files: int = 8):
    """Rewrite ``flight_events`` into at most ``n_files`` clustered files at a new location."""
    ensure_utc(spark)
    out = os.path.join(run_folder(spark, "compact_and_cluster"), "flight_events")
    layout.compact_and_cluster(read_table(spark, root, "flight_events"), out, list(cluster_by), n_files)
    return spark.read.parquet(out)


def _monitor(spark, root, job, build):
    ensure_utc(spark)
    base = run_folder(spark, job)
    log = event_log.read_log_files(spark, _log(root))
    q = monitors.start_snapshot(build(log), os.path.join(base, "result"), os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "result"))


def run_delivery_rate_windows(spark, root):
    return _monitor(spark, root, "delivery_rate_windows", monitors.delivery_rates)


def run_partition_progress(spark, root):
    return _monitor(spark, root, "partition_progress", monitors.partition_progress)


def run_merge_batch_metrics(spark, root):
    inp = _inputs(spark, root)
    return replay.merge_batch_metrics(accepted_deliveries(inp), inp.silver, inp.contract)


YEAR_FIELD = Field("YEAR", "year", "int")


def run_promote_new_field(spark, root, with_gold: bool = False, lake: str | None = None):
    """Add ``year`` to the stored Silver table by merging deliveries under the wider contract.

    Files written before lack the column and read as NULL.  Flights whose stored version carries the
    field get it, also where Silver took that version under the narrower contract.
    Gold is rebuilt only on request.  Returns the Silver keys with their ``year``.
    """
    inp, paths = _seeded(spark, root, "promote_new_field", lake)
    extended = inp.contract.with_field(YEAR_FIELD)
    wider = FlightInputs(inp.log, inp.silver, extended)
    silver_table.upsert(spark, paths.table("silver"), accepted_deliveries(wider), extended)
    merged = silver_table.read_silver(spark, paths.table("silver"), extended)
    if with_gold:
        refresh.refresh_gold(spark, merged, paths, extended)
    return merged.select(*inp.contract.key_columns, "year")


def run_repair_renamed_field(spark, root, lake: str | None = None):
    """Recover ORIGIN_CODE deliveries into the lakehouse's Silver; records what was recovered."""
    inp, paths = _seeded(spark, root, "repair_renamed_field", lake)
    raw = silver.repair_renamed(raw_events(inp))
    repaired = silver.apply_contract(bronze.valid_rows(raw.where("repaired"), inp.contract), inp.contract)
    (silver.accepted(repaired, inp.contract).select("eh_partition_id", "eh_offset")
     .write.mode("overwrite").parquet(paths.table("recovered")))
    typed = silver.apply_contract(bronze.valid_rows(raw, inp.contract), inp.contract)
    silver_table.upsert(spark, paths.table("silver"), silver.accepted(typed, inp.contract), inp.contract)
    out = silver_table.read_silver(spark, paths.table("silver"), inp.contract)
    refresh.refresh_gold(spark, out, paths, inp.contract)
    return out


def run_airport_reachability(spark, root):
    return network.airport_reachability(_fact(spark, root))


def run_cancellation_risk_model(spark, root):
    return models.cancellation_risk(read_table(spark, root, "flight_archive"), _fact(spark, root))


def run_delay_risk_model(spark, root):
    return models.delay_risk(read_table(spark, root, "flight_archive"), _fact(spark, root))


def run_missed_connections(spark, root, min_minutes: int = 45, max_minutes: int = 180):
    return connections.missed_connections(_fact(spark, root), min_minutes, max_minutes)


def run_retention_exposure(spark, root, retention_hours: int = 24):
    return cadence.retention_exposure(_inputs(spark, root).log, _runs(spark, root), retention_hours)


def run_refresh_cadence(spark, root, interval_hours=(1, 3, 6, 12, 24)):
    return cadence.refresh_cadence(_inputs(spark, root).log, _runs(spark, root), interval_hours)


def run_workflow_incidents(spark, root): return health.workflow_incidents(_runs(spark, root))


def run_quarantine_payload_samples(spark, root):
    inp = _inputs(spark, root)
    return bronze.quarantine_payload_samples(_quarantined(inp), inp.contract)


def run_daily_health_check(spark, root, as_of=health.DEFAULT_AS_OF):
    return health.daily_health_check(_runs(spark, root), run_layer_counts(spark, root),
                                     health.bronze_freshness(_inputs(spark, root).log, as_of),
                                     run_quarantine_growth(spark, root), run_layer_order(spark, root), as_of)


def run_flight_version_history(spark, root):
    inp = _inputs(spark, root)
    return replay.flight_version_history(accepted_deliveries(inp), inp.silver, inp.contract)


def run_trace_deliveries(spark, root):
    inp = _inputs(spark, root)
    judged = raw_events(inp).withColumn("is_valid", bronze.required_present(inp.contract))
    return replay.trace_deliveries(silver.apply_contract(judged, inp.contract, ("is_valid",)), inp.silver, inp.contract)


def run_silver_compaction_report(spark, root, target_bytes: int = 128 << 20, lake: str | None = None):
    """Compact the lakehouse's Silver table into a new folder beside it; files and bytes per day before and after."""
    run_merge_silver(spark, root, lake := lake or run_folder(spark, "silver_compaction_report"))
    paths = LayerPaths(lake)
    return silver_table.compact_silver(spark, paths.table("silver"), os.path.join(run_folder(spark, "compacted"), "silver"),
                                       read_contract(spark, root), target_bytes)


def run_incremental_refresh(spark, root, lake: str | None = None):
    """Take the log into one lasting lakehouse month by month; each layer's row count before and after every run."""
    inp = _inputs(spark, root)
    return refresh.refresh_by_month(spark, inp.log, inp.silver, _lake(spark, "incremental_refresh", lake), inp.contract)


def run_maintain_daily_mart(spark, root, lake: str | None = None):
    """Merge the log into Silver and keep the daily figures per departure airport current by what that changes."""
    inp, paths = _seeded(spark, root, "maintain_daily_mart", lake)
    return refresh.maintain_daily_mart(spark, accepted_deliveries(inp), paths, inp.contract)


def run_load_csv_to_gold(spark, root, max_bytes: int = 1_000_000, lake: str | None = None):
    """Take on-time CSV files all the way: into the lakehouse's event log, through Bronze and Silver into Gold.

    Returns the fact table.  Files that were loaded before change nothing but run times.
    """
    contract = read_contract(spark, root)
    paths = _lake(spark, "load_csv_to_gold", lake)
    run_publish_csv_events(spark, root, max_bytes, paths.table("event_log"))
    refresh.refresh_layers(spark, paths.table("event_log"), read_table(spark, root, "silver_flights"), paths, contract, max_share=1.0)
    return spark.read.parquet(paths.table("fact_flights"))


def _of_flights(rows, keys, contract):
    """Only the rows of the flights in ``keys``."""
    wanted = keys.select(F.struct(*contract.key_columns).alias("wanted_key"))
    return rows.join(wanted, F.struct(*contract.key_columns) == F.col("wanted_key"), "left_semi")


def run_withdraw_deliveries(spark, root, start="2024-02-10 00:00:00", end="2024-02-11 00:00:00", lake: str | None = None):
    """Take the deliveries enqueued in [start, end) out of Silver and Gold again; the flights' last other versions return.

    One row per flight whose Silver row was withdrawn.  The deliveries stay in the log and can be merged again.
    """
    inp, paths, valid = _merged(spark, root, "withdraw_deliveries", lake)
    sent = F.col("eh_enqueued_time")
    faulty = (sent >= F.lit(start).cast("timestamp")) & (sent < F.lit(end).cast("timestamp"))
    withdrawn = silver.accepted(silver.apply_contract(valid.where(faulty), inp.contract), inp.contract).checkpoint()
    stored = silver_table.read_silver(spark, paths.table("silver"), inp.contract).where(silver_table.partitions_of(withdrawn))
    delivery = ["eh_enqueued_time", "eh_partition_id", "eh_offset"]
    flights = stored.join(withdrawn.select(*delivery), delivery, "left_semi").select(*inp.contract.key_columns).checkpoint()
    rest = silver.accepted(silver.apply_contract(valid.where(~faulty), inp.contract), inp.contract)
    restored = silver.merge_rows(_of_flights(inp.silver, flights, inp.contract), _of_flights(rest, flights, inp.contract), inp.contract)
    changed = silver_table.replace_flights(spark, paths.table("silver"), flights, restored, inp.contract)
    refresh.refresh_gold(spark, silver_table.read_silver(spark, paths.table("silver"), inp.contract), paths, inp.contract)
    return changed.select(*inp.contract.key_columns, F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("action"),
                          F.col("before.eh_enqueued_time").alias("withdrawn_enqueued_time"),
                          F.col("after.eh_enqueued_time").alias("restored_enqueued_time"))


def run_correct_silver_typing(spark, root, int_rule=typed_spelled_int, lake: str | None = None):
    """Bring a Silver table that already holds the deliveries in line with a new typing rule for int fields.

    Only flights with a value that the rule reads differently are worked out again, from the deliveries and the
    Silver rows of before; a flight whose key changes moves.  Returns all of Silver.
    """
    inp, paths, valid = _merged(spark, root, "correct_silver_typing", lake)
    flights = silver.flights_retyped(valid, int_rule, inp.contract).checkpoint()
    typed = silver.accepted(silver.apply_contract(valid, inp.contract, int_rule=int_rule), inp.contract)
    rows = silver.merge_rows(_of_flights(inp.silver, flights, inp.contract), _of_flights(typed, flights, inp.contract), inp.contract)
    silver_table.replace_flights(spark, paths.table("silver"), flights, rows, inp.contract)
    corrected = silver_table.read_silver(spark, paths.table("silver"), inp.contract)
    refresh.refresh_gold(spark, corrected, paths, inp.contract)
    return corrected
