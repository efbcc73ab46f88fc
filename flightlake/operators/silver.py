"""Silver: type valid deliveries by the contract and keep one row per flight.

The business key is seven columns and NULL equals NULL in it (grouping and
window partitioning already compare keys that way).  The version with the
greatest enqueue time wins; ties fall to the higher log partition and offset,
so the choice is deterministic and a replay is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT, Field
from flightlake.functions.typing import typed_int, typed_text

VERSION_ORDER = ["eh_enqueued_time", "eh_partition_id", "eh_offset"]


def typed_column(f: Field, contract: Contract, int_rule: Callable[[Column], Column] = typed_int) -> Column:
    src = F.col(f.wire)
    if f.dtype == "int":
        return int_rule(src).alias(f.column)
    return typed_text(src, upper=f.column in contract.upper_case).alias(f.column)


def apply_contract(valid: DataFrame, contract: Contract = DEFAULT_CONTRACT,
                   extra_lineage: tuple[str, ...] = (), int_rule: Callable[[Column], Column] = typed_int) -> DataFrame:
    """Bronze rows to typed Silver columns plus lineage; extras are ignored."""
    return valid.select(
        *[typed_column(f, contract, int_rule) for f in contract.fields],
        "eh_enqueued_time", "eh_offset", "eh_partition_id", "ingest_ts", *extra_lineage)


def required_typed(contract: Contract = DEFAULT_CONTRACT) -> Column:
    cond = F.lit(True)
    for f in contract.required:
        cond = cond & F.col(f.column).isNotNull()
    return cond


def accepted(typed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Typed rows whose required columns survived typing."""
    return typed.filter(required_typed(contract))


def rejects(typed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """``silver_rejects``: typed rows lacking a required column, with the list."""
    missing = F.array_compact(F.array(*[F.when(F.col(f.column).isNull(), F.lit(f.column))
                                        for f in contract.required]))
    return typed.filter(~required_typed(contract)).withColumn("missing_fields", missing)


def dedup_latest(df: DataFrame, keys: list[str], order: list[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the greatest ``order`` tuple wins.

    ``row_number() = 1`` lets Spark put a partial per-group limit before the
    shuffle, so a hot key is cut to one row per input partition map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def merge_rows(existing: DataFrame, updates: DataFrame, contract: Contract = DEFAULT_CONTRACT,
               refreshed_at: Column | None = None) -> DataFrame:
    """Upsert: new keys inserted, older versions replaced, the rest unchanged.

    ``existing`` has the Silver schema; ``updates`` are accepted typed rows.
    Winners taken from the updates get the run's ``refreshed_at``.
    """
    ts = refreshed_at if refreshed_at is not None else F.current_timestamp()
    cols = existing.columns
    incoming = updates.withColumn("refreshed_at", ts).select(*cols)
    return dedup_latest(existing.unionByName(incoming), contract.key_columns)


def flights_retyped(valid: DataFrame, int_rule: Callable[[Column], Column], contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Keys of all flights that a new int rule touches: where its deliveries belonged, and where they belong now."""
    retyped = [~typed_int(F.col(f.wire)).eqNullSafe(int_rule(F.col(f.wire))) for f in contract.int_fields]
    changed = valid.where(reduce(or_, retyped, F.lit(False)))
    keys = [f for f in contract.fields if f.key_position]
    both = F.array(*[F.struct(*[typed_column(f, contract, rule) for f in keys]) for rule in (typed_int, int_rule)])
    flights = changed.select(F.explode(both).alias("flight")).select("flight.*")
    return accepted(flights, contract).select(*contract.key_columns).distinct()


def silver_columns(contract: Contract = DEFAULT_CONTRACT) -> list[str]:
    return contract.columns + ["eh_enqueued_time", "eh_offset", "eh_partition_id",
                               "ingest_ts", "refreshed_at"]


def repair_renamed(raw: DataFrame, old: str = "ORIGIN", new: str = "ORIGIN_CODE") -> DataFrame:
    """Read a renamed field back under its contract name.

    A delivery whose object lacks ``old`` as a key but carries ``new`` (kept
    in ``extra_fields``) gets ``old`` from it and ``repaired`` set; all other
    deliveries are unchanged.
    """
    from flightlake.operators.bronze import body_map
    candidate = F.col(old).isNull() & F.map_contains_key(F.col("extra_fields"), F.lit(new))
    lacks_old = ~F.array_contains(F.map_keys(body_map(F.col("raw_payload"))), F.lit(old))
    repaired = F.coalesce(F.when(candidate, lacks_old), F.lit(False))
    return (raw.withColumn("repaired", repaired)
            .withColumn(old, F.when(F.col("repaired"), F.col("extra_fields")[new]).otherwise(F.col(old))))
