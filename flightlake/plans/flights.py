"""The batch chain from the event log to the Gold fact.

``events_raw`` -> valid -> typed -> accepted -> merged Silver -> fact.  Each
step is a lazy DataFrame, so a query over Gold lets Catalyst prune the
unneeded JSON fields and Silver columns all the way down to the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from flightlake.contract import Contract
from flightlake.operators import bronze, gold, silver
from flightlake.session import compile_wide_rows, ensure_utc
from flightlake.sources.tables import read_contract, read_table


@dataclass
class FlightInputs:
    """The tables a refresh reads: the log, the prior Silver and the contract."""
    log: DataFrame
    silver: DataFrame
    contract: Contract

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "FlightInputs":
        ensure_utc(spark)
        compile_wide_rows(spark)
        return cls(read_table(spark, root, "flight_events"),
                   read_table(spark, root, "silver_flights"),
                   read_contract(spark, root))


def raw_events(inp: FlightInputs, ingest_ts: Column | None = None) -> DataFrame:
    return bronze.parse_events(inp.log, inp.contract, ingest_ts)


def typed_valid(inp: FlightInputs, raw: DataFrame | None = None) -> DataFrame:
    """Valid Bronze rows typed by the contract (rejects not yet removed)."""
    raw = raw if raw is not None else raw_events(inp)
    return silver.apply_contract(bronze.valid_rows(raw, inp.contract), inp.contract)


def accepted_deliveries(inp: FlightInputs, raw: DataFrame | None = None) -> DataFrame:
    return silver.accepted(typed_valid(inp, raw), inp.contract)


def merged_silver(inp: FlightInputs, raw: DataFrame | None = None,
                  refreshed_at: Column | None = None) -> DataFrame:
    """Silver after upserting every accepted delivery into the prior Silver."""
    return silver.merge_rows(inp.silver, accepted_deliveries(inp, raw), inp.contract, refreshed_at)


def gold_fact(inp: FlightInputs, refreshed_at: Column | None = None) -> DataFrame:
    return gold.fact_flights(merged_silver(inp), inp.contract, refreshed_at)
