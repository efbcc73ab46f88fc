"""Edge cases of the operators on small rows built here (all made up for the tests)."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from flightlake.contract import DEFAULT_CONTRACT
from flightlake.functions import round_ratio, typed_int
from flightlake.operators import analytics as A
from flightlake.operators import bronze, connections, gold, health, layout, models, replay, silver

FACT_SCHEMA = ("month int, day_of_month int, day_of_week int, carrier_code string, tail_num string, "
               "flight_num int, origin_code string, dest_code string, crs_dep_time int, "
               "dep_delay_minutes int, cancelled int, distance_miles int, late_aircraft_delay_minutes int")


def fact(spark, rows):
    full = []
    for r in rows:
        d = dict(month=1, day_of_month=1, day_of_week=1, carrier_code="AA", tail_num="N1", flight_num=1,
                 origin_code="JFK", dest_code="LAX", crs_dep_time=800, dep_delay_minutes=0, cancelled=0,
                 distance_miles=1000, late_aircraft_delay_minutes=None)
        d.update(r)
        full.append(tuple(d[k.split()[0]] for k in FACT_SCHEMA.split(", ")))
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_int_typing_rule(spark):
    vals = ["0800", "5.00", "5.7", "n/a", "NaN", "", " 12", "1e2", "-3", "+4", "99999999999", None, " 1,204 "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.t for r in df.select(typed_int("v").alias("t")).collect()]
    assert got == [800, 5, None, None, None, None, 12, None, -3, 4, None, None, None]


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r.r for r in df.select(round_ratio("n", "d").alias("r")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, 0.0, None]


def test_corrupt_bodies_are_kept_and_quarantined(spark):
    # Made-up deliveries, including deliberately broken bodies.
    bodies = ["{oops", "[1]", "", None, '{"MONTH":"3","ORIGIN":"","DEST":"LAX","_row_num":7,"YEAR":"2024"}',
              '{"MONTH":null,"ORIGIN_CODE":"JFK","DEST":"LAX"}']
    env = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), None, b) for i, b in enumerate(bodies)],
                                "partition_id int, event_offset long, enqueued_time timestamp, event_key string, event_body string")
    raw = bronze.parse_events(env, DEFAULT_CONTRACT)
    rows = {r.eh_offset: r for r in raw.collect()}
    assert [rows[i].is_corrupt for i in range(6)] == [True, True, True, True, False, False]
    assert rows[4]._row_num == "7" and rows[4].ORIGIN == "" and rows[4].extra_fields == {"YEAR": "2024"}
    valid = {r.eh_offset for r in bronze.valid_rows(raw).collect()}
    assert valid == {4}
    codes = {r.eh_offset: (r.reason_code, r.missing_fields)
             for r in bronze.quarantine_reason_codes(bronze.quarantine(raw)).collect()}
    assert codes[0] == ("parse_failure", [])
    assert codes[5] == ("contract_drift", ["MONTH", "ORIGIN"])
    typed = silver.apply_contract(bronze.valid_rows(raw))
    assert [r.missing_fields for r in silver.rejects(typed).collect()] == [["origin_code"]]


def test_dedup_prefers_latest_then_higher_offset(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, None, t, 3, 9, "a"), (1, None, t, 3, 10, "b"), (1, None, t - dt.timedelta(days=1), 9, 99, "c")],
                               "k int, k2 int, eh_enqueued_time timestamp, eh_partition_id int, eh_offset long, v string")
    assert [r.v for r in silver.dedup_latest(df, ["k", "k2"]).collect()] == ["b"]


def test_worst_flights_keep_ties(spark):
    f = fact(spark, [dict(dep_delay_minutes=d, flight_num=i) for i, d in enumerate([9, 5, 5, 3, 1])])
    got = [(r.dep_delay_minutes, r.delay_rank) for r in A.worst_flights_per_route(f).collect()]
    assert got == [(9, 1), (5, 2), (5, 2), (3, 3)]


def test_unweighted_network_benchmark(spark):
    rows = ([dict(origin_code="A", dest_code="B", dep_delay_minutes=10, flight_num=i) for i in range(30)]
            + [dict(origin_code="C", dest_code="D", dep_delay_minutes=20, flight_num=i) for i in range(300)]
            + [dict(origin_code="E", dest_code="F", dep_delay_minutes=99, flight_num=i) for i in range(29)])
    got = [tuple(r) for r in A.routes_worse_than_network(fact(spark, rows)).collect()]
    assert got == [("C-D", 20.0, 15.0, 5.0, 300)]


def test_distance_bucket_edges(spark):
    f = fact(spark, [dict(distance_miles=m, flight_num=i) for i, m in enumerate([499, 500, 1499, 1500, 2999, 3000, None])])
    got = {r.distance_bucket: r.total_flights for r in A.distance_cohorts(f).collect()}
    assert got == {"Short-haul (<500 mi)": 1, "Medium-haul (500-1500 mi)": 2,
                   "Long-haul (1500-3000 mi)": 2, "Ultra-long-haul (3000+ mi)": 1}


def test_daily_change_uses_previous_observed_day(spark):
    f = fact(spark, [dict(day_of_month=1, dep_delay_minutes=10), dict(day_of_month=5, dep_delay_minutes=30, flight_num=2)])
    got = [tuple(r) for r in A.daily_delay_change(f).collect()]
    assert got == [("JFK-LAX", 5, 30.0, 10.0, 20.0)]


def test_cumulative_null_day_first(spark):
    f = fact(spark, [dict(day_of_month=None, cancelled=1), dict(day_of_month=1, flight_num=2), dict(day_of_month=2, flight_num=3)])
    got = [(r.day_of_month, r.cumulative_flights, r.cumulative_cancelled)
           for r in A.cumulative_cancellations(f, ["JFK-LAX"]).collect()]
    assert got == [(None, 1, 1), (1, 2, 1), (2, 3, 1)]


def test_late_aircraft_chains_and_rotation_breaks(spark):
    from flightlake.operators import aircraft
    rows = [dict(crs_dep_time=600, flight_num=1, origin_code="A", dest_code="B", late_aircraft_delay_minutes=5),
            dict(crs_dep_time=900, flight_num=2, origin_code="B", dest_code="C", late_aircraft_delay_minutes=7),
            dict(crs_dep_time=1200, flight_num=3, origin_code="D", dest_code="E", late_aircraft_delay_minutes=0),
            dict(crs_dep_time=1500, flight_num=4, origin_code="E", dest_code="F", late_aircraft_delay_minutes=1)]
    f = fact(spark, rows)
    chains = [(r.first_flight_num, r.chain_length, r.total_late_aircraft_minutes)
              for r in aircraft.late_aircraft_chains(f).collect()]
    assert chains == [(1, 2, 12)]
    breaks = [(r.prev_flight_num, r.next_flight_num) for r in aircraft.rotation_breaks(f).collect()]
    assert breaks == [(2, 3)]


def test_rotations_of_a_busy_placeholder_tail_number(spark):
    from flightlake.operators import aircraft
    pick = random.Random(4)
    flights = [dict(crs_dep_time=pick.choice([5, 610, 615, 640, 1200, 1459, 2359]), flight_num=n, origin_code=pick.choice("AB"),
                    dest_code=pick.choice("AB"), late_aircraft_delay_minutes=pick.choice([None, 0, 3, 4, 5, 6])) for n in range(300)]
    f = fact(spark, flights)
    flights.sort(key=lambda r: (r["crs_dep_time"], r["flight_num"]))
    runs = [list(run) for late, run in itertools.groupby(flights, lambda r: bool(r["late_aircraft_delay_minutes"])) if late]
    want = [(r[0]["flight_num"], len(r), sum(x["late_aircraft_delay_minutes"] for x in r)) for r in runs if len(r) > 1]
    got = aircraft.late_aircraft_chains(f).select("first_flight_num", "chain_length", "total_late_aircraft_minutes").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    want = [(a["flight_num"], b["flight_num"]) for a, b in itertools.pairwise(flights) if a["dest_code"] != b["origin_code"]]
    got = aircraft.rotation_breaks(f).select("prev_flight_num", "next_flight_num").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_correction_history_matches_brute_force(spark):
    keys = DEFAULT_CONTRACT.key_columns
    t = dt.datetime(2024, 1, 1)
    cols = DEFAULT_CONTRACT.flight_columns

    def row(delay, hours):
        base = {c: None for c in cols}
        base.update(month=1, day_of_month=2, carrier_code="AA", flight_num=7, origin_code="JFK", dest_code="LAX",
                    crs_dep_time=800, dep_delay_minutes=delay, cancelled=0)
        return tuple(base[c] for c in cols) + (t + dt.timedelta(hours=hours),)

    schema = ", ".join(f"{f.column} {'int' if f.dtype == 'int' else 'string'}"
                       for f in DEFAULT_CONTRACT.flight_fields) + ", eh_enqueued_time timestamp"
    acc = spark.createDataFrame([row(5, 0), row(5, 1), row(40, 2)], schema)
    prior = spark.createDataFrame([], schema)
    got = [(r.changed_columns, r.first_dep_delay_minutes, r.final_dep_delay_minutes)
           for r in replay.correction_history(acc, prior).collect()]
    assert got == [(["dep_delay_minutes"], 5, 40)]
    assert replay.replay_audit(acc).first().versions == 2


def test_model_learns_a_planted_signal(spark):
    rows = [dict(carrier_code=c, flight_num=i, cancelled=1 if c == "ZZ" else 0)
            for i in range(300) for c in ("AA", "ZZ")]
    flights = fact(spark, rows)
    scores = models.cancellation_risk(flights.withColumn("year", F.lit(2022)), flights)
    likely = {r.carrier_code: r.p for r in scores.groupBy("carrier_code").agg(F.avg("cancel_probability").alias("p")).collect()}
    assert likely["ZZ"] > 0.9 and likely["AA"] < 0.1
    assert scores.count() == 600


def test_json_bodies_keep_number_spelling_and_reject_text_after_the_object(spark):
    """Bodies made up for the test, some deliberately malformed."""
    cases = {
        '{"a":2.50,"b":"at 1.50, then","c":1e2,"d":-0,"e":3}':
            {"a": "2.50", "b": "at 1.50, then", "c": "1e2", "d": "-0", "e": "3"},
        '{"n":{"x":[1,"}"]},"z":2.50}': {"n": '{"x":[1,"}"]}', "z": "2.50"},
        ' {"a" : null, "b" : 7.0} ': {"a": None, "b": "7.0"},
        '{}': {}, '{"a":1} x': None, '{"a":1},{"a":2}': None, "{'a':'1'}": None, '{"a":01.5}': None,
        '[{"a":1}]': None, '5': None, '': None,
    }
    df = spark.createDataFrame([(b,) for b in cases], "body string")
    got = {r.body: r.m for r in df.select("body", bronze.body_map(F.col("body")).alias("m")).collect()}
    assert got == cases


def test_airports_take_id_and_city_from_their_latest_flights(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)
    rows = [("JFK", 1, "New York", "LAX", 2, "Los Angeles", t(1)), ("LAX", 2, None, "JFK", None, "New York City", t(3)),
            ("LAX", 9, "L.A.", "ORD", None, None, t(2)), ("JFK", 7, None, "LAX", None, None, t(2))]
    flights = spark.createDataFrame(rows, "origin_code string, origin_airport_id int, origin_city string, dest_code string, "
                                          "dest_airport_id int, dest_city string, eh_enqueued_time timestamp")
    got = {r.airport_code: (r.airport_id, r.city) for r in gold.dim_airport(flights).collect()}
    assert got == {"JFK": (7, "New York City"), "LAX": (2, "L.A."), "ORD": (None, None)}


def test_preview_returns_rows_of_the_table(spark):
    table = spark.range(100)
    assert layout.preview_table(table).count() == 5 and layout.preview_table(table.limit(3)).count() == 3
    assert layout.preview_table(table, 7).join(table, "id").count() == 7


def test_delay_quantiles_and_aircraft_counts(spark):
    delays = [(i * 37) % 500 for i in range(500)]
    rows = [dict(dep_delay_minutes=d, tail_num=f"N{d % 40}") for d in delays]
    rows += [dict(cancelled=1, dep_delay_minutes=None, tail_num=None), dict(dep_delay_minutes=None), dict(cancelled=None, dep_delay_minutes=9999)]
    flights = fact(spark, rows)
    quantiles = A.approx_delay_quantiles(flights).first()
    assert quantiles.flights == 500
    for q, value in ((0.5, quantiles.p50), (0.9, quantiles.p90), (0.99, quantiles.p99)):
        assert sum(d <= value for d in delays) / 500 >= q - 0.01 and sum(d < value for d in delays) / 500 <= q + 0.01
    tails = A.approx_distinct_tails(flights).first()
    assert (tails.departures, tails.distinct_tails) == (503, 40)


def test_connections_match_all_pairs(spark):
    rng = random.Random(5)
    time = lambda: rng.randrange(0, 24) * 100 + rng.randrange(0, 60)
    rows = [(1, rng.choice([1, 2, None]), *rng.sample("ABCD", 2), time(), time(), rng.choice([None, 0, 30, 200]), rng.choice([None, 0, 90]),
             rng.choice([0, 0, 0, 1])) for _ in range(400)]
    columns = "month int, day_of_month int, origin_code string, dest_code string, crs_dep_time int, crs_arr_time int, arr_delay_minutes int, dep_delay_minutes int, cancelled int"
    clock = lambda t: t // 100 * 60 + t % 100
    want = {}
    for _, day, a, b, out, due, late, _, gone in rows:
        for _, day2, c, d, leaves, _, _, held, gone2 in rows:
            if (day is not None and day == day2 and b == c and d != a and due > out and 45 <= clock(leaves) - clock(due) <= 180
                    and late is not None and held is not None and gone == gone2 == 0):
                all_, missed = want.get(b, (0, 0))
                want[b] = all_ + 1, missed + (clock(due) + late > clock(leaves) + held)
    got = connections.missed_connections(spark.createDataFrame(rows, columns)).collect()
    assert {r.airport_code: (r.connections, r.missed) for r in got} == want and len(want) == 4


def test_every_health_check_can_fail(spark):
    """Reports made up so that each check fails in turn, and one without any data."""
    t = lambda h: dt.datetime(2024, 3, 31, h, tzinfo=dt.timezone.utc)
    runs = lambda state: spark.createDataFrame([(1, 5, "gold_refresh", 1, "FAILED"), (2, 6, "bronze_ingest", 1, "FAILED"), (3, 6, "bronze_ingest", 2, state)],
                                               "task_run_id long, run_id long, task_key string, attempt int, state string")
    counts = lambda ok: spark.createDataFrame([("raw", 1, True), ("fact", 1, ok)], "layer string, rows long, ok boolean")
    fresh = lambda age: spark.createDataFrame([(1, 0, True), (None, age, age < 100)], "partition_id int, age_minutes long, ok boolean")
    growth = lambda rate: spark.createDataFrame([(t(0).date(), rate, rate > 1)], "day date, rate_pct double, flagged boolean")
    order = lambda hour: spark.createDataFrame([(6, t(5), t(hour)), (5, t(5), t(1))], "run_id long, silver_ended_at timestamp, gold_started_at timestamp")
    good = [runs("SUCCESS"), counts(True), fresh(50), growth(0.5), order(6)]
    bad = [runs("RUNNING"), counts(False), fresh(500), growth(2.5), order(4)]
    check = lambda parts: [(r.check_no, r.value, r.ok) for r in health.daily_health_check(*parts).orderBy("check_no").collect()]
    assert check(good) == [(1, 0.0, True), (2, 0.0, True), (3, 50.0, True), (4, 0.5, True), (5, 3600.0, True)]
    assert check(bad) == [(1, 1.0, False), (2, 1.0, False), (3, 500.0, False), (4, 2.5, False), (5, -3600.0, False)]
    assert check([part.limit(0) for part in good]) == [(1, 0.0, True), (2, 0.0, True), (3, None, False), (4, None, True), (5, None, False)]
