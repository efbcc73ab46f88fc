"""Schema drift: which fields arrive, and whether they still fit the contract.

Bodies are plain text on the wire, so a renamed field shows only as a
missing key and a type change only as values that no longer type.  Key
presence comes from the parsed top-level object (a key with a JSON null
value is present), never from the typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.functions.typing import fails_int_typing
from flightlake.operators.bronze import body_map


def _objects(log: DataFrame) -> DataFrame:
    # As in Bronze, the generator keeps filters from repeating the parse.
    return (log.select(F.explode(F.array(body_map(F.col("event_body")))).alias("obj"), "enqueued_time")
            .where(F.col("obj").isNotNull()))


def observed_schema(log: DataFrame) -> DataFrame:
    """Per top-level key: deliveries carrying it and when it was first and last seen."""
    return (_objects(log)
            .select(F.explode(F.map_keys("obj")).alias("field"), "enqueued_time")
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("enqueued_time").alias("first_seen"),
                 F.max("enqueued_time").alias("last_seen")))


def detect_drift(log: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Additive, missing and retyped fields against the contract, with shares.

    One parse and one aggregation: every object delivery emits tagged
    (kind, field) pairs for its extra keys, its absent contract keys and its
    retyped int values, plus one ``total`` tag.  Partial aggregation folds
    them map-side; only the few resulting rows meet in the share window.
    """
    wires = F.array(*[F.lit(f.wire) for f in contract.fields])
    obj = F.col("obj")
    keys = F.map_keys(obj)

    def tag(kind, field):
        return F.struct(F.lit(kind).alias("kind"), field.cast("string").alias("field"))

    extra = F.transform(F.array_except(keys, wires), lambda k: tag("additive", k))
    absent = F.transform(F.array_except(wires, keys), lambda w: tag("missing", w))
    ints = [f.wire for f in contract.int_fields]
    # Look each int value up once; the checks below then read plain columns.
    values = _objects(log).select("obj", *[F.try_element_at(obj, F.lit(w)).alias(f"_v{i}")
                                           for i, w in enumerate(ints)])
    bad = F.array_compact(F.array(*[F.when(fails_int_typing(F.col(f"_v{i}")), tag("retyped", F.lit(w)))
                                    for i, w in enumerate(ints)]))
    tags = F.concat(extra, absent, bad, F.array(tag("total", F.lit(None))))
    counts = (values.select(F.inline(tags))
              .groupBy("kind", "field").agg(F.count(F.lit(1)).alias("rows")))
    total = F.max(F.when(F.col("kind") == "total", F.col("rows"))).over(Window.partitionBy())
    return (counts.withColumn("_total", total).where(F.col("kind") != "total")
            .select("field", "kind", F.col("rows").cast("long").alias("rows"),
                    (F.col("rows") / F.col("_total")).alias("share"),
                    F.col("kind").isin("missing", "retyped").alias("breaking")))


def drift_gate(report: DataFrame, contract: Contract = DEFAULT_CONTRACT, max_share: float = 0.0) -> DataFrame:
    """One verdict row: the worst per-field breaking share against ``max_share``.

    A field's breaking share is its missing share plus its retyped share;
    ties go to the lowest contract ordinal; additive fields never count.
    """
    spark = report.sparkSession
    order = spark.createDataFrame([(f.wire, f.ordinal) for f in contract.fields],
                                  "field string, ordinal int")
    per_field = (report.where("breaking").join(order, "field")
                 .groupBy("field", "ordinal").agg(F.sum("share").alias("s")))
    worst = per_field.agg(F.max_by(F.struct("field", "s"),
                                   F.struct(F.col("s"), -F.col("ordinal"))).alias("w"))
    share = F.coalesce(F.col("w.s"), F.lit(0.0))
    return worst.select(share.alias("max_breaking_share"), F.col("w.field").alias("worst_field"),
                        (share <= F.lit(float(max_share))).alias("passed"))


def cast_failure_counts(raw: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Distinct raw values of int fields that fail typing, with delivery counts.

    Each row keeps only its failing (field, value) pairs before exploding, so
    the shuffle carries failures, not every field of every delivery.
    """
    pairs = F.array(*[F.struct(F.lit(f.wire).alias("wire_field"), F.col(f.wire).alias("bad_value"))
                      for f in contract.int_fields])
    bad = F.filter(pairs, lambda s: fails_int_typing(s["bad_value"]))
    return (raw.where(~F.col("is_corrupt")).select(F.inline(bad))
            .groupBy("wire_field", "bad_value").agg(F.count(F.lit(1)).alias("rows")))
