"""Bronze: capture deliveries untyped, validate them, quarantine the rest.

Every delivery of the log becomes one ``events_raw`` row.  The JSON body is
parsed once into a string map; contract fields are looked up by exact
(case-sensitive) name, everything else lands in ``extra_fields``.  A body that
is NULL or not a JSON object is kept with ``is_corrupt`` set, so nothing is
ever lost before validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT

QUARANTINE_REASON = "Failed bronze validation: null MONTH, ORIGIN, or DEST"

_OBJ = "_body_map"
_VALUES = "_contract_values"


def _skipped(depth: int) -> str:
    """Pattern of a JSON string, or of an object or array with up to ``depth`` levels."""
    text = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    return text if not depth else rf'(?:{text}|[\[{{][^"\[\]{{}}]*+(?:{_skipped(depth - 1)}[^"\[\]{{}}]*+)*+[\]}}])'


#: A number of the outermost object, after all that stands between it and the one before.
_NUMBER = (r'((?:^\s*+\{|(?!^)\G)[^"\[{0-9-]*+(?:' + _skipped(3) + r'[^"\[{0-9-]*+)*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}])')
#: Numbers that would be spelled anew: those with a fraction or exponent, and minus zero.
_RESPELLED = r":\s*+(?:-0|-?+[0-9]++[.eE])"


def body_map(body: Column) -> Column:
    """The top-level object of a JSON body as map<string,string>; NULL when the
    body is NULL, malformed, not an object or more than one object.

    Nested values keep their JSON text and numbers their JSON spelling.  The parser
    would turn 2.50 into 2.5, so such numbers are quoted before; those that follow a value
    nested more than three levels deep are not.
    """
    exact = F.when(F.rlike(body, F.lit(_RESPELLED)), F.regexp_replace(body, _NUMBER, '$1"$2"')).otherwise(body)
    # as one element of an array, followed by another, text after the object is an error or a third element
    parsed = F.from_json(F.concat(F.lit("["), exact, F.lit(",null]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def parse_events(envelope: DataFrame, contract: Contract = DEFAULT_CONTRACT,
                 ingest_ts: Column | None = None) -> DataFrame:
    """Envelope rows (``partition_id, event_offset, enqueued_time, event_body``)
    to ``events_raw`` rows: untyped contract fields, extras and log lineage."""
    ingest = ingest_ts if ingest_ts is not None else F.current_timestamp()
    known = F.array(*[F.lit(w) for w in contract.wire_fields])
    # All fields are looked up in one expression: one for each would make a method too long for the JVM to compile.
    looked_up = F.transform(F.array(body_map(F.col("event_body"))), lambda obj: F.struct(
        obj.alias(_OBJ), F.transform(known, lambda wire: F.try_element_at(obj, wire)).alias(_VALUES)))
    # Filters on parsed fields cannot move below a generator; without it each would repeat the parse.
    staged = envelope.select(
        F.inline(looked_up),
        F.col("event_body").alias("raw_payload"),
        F.col("enqueued_time").alias("eh_enqueued_time"),
        F.col("event_offset").cast("long").alias("eh_offset"),
        F.col("partition_id").cast("int").alias("eh_partition_id"),
    )
    obj = F.col(_OBJ)
    fields = [F.col(_VALUES)[i].alias(w) for i, w in enumerate(contract.wire_fields)]
    return staged.select(
        *fields,
        "raw_payload",
        obj.isNull().alias("is_corrupt"),
        F.map_filter(obj, lambda k, v: ~F.array_contains(known, k)).alias("extra_fields"),
        "eh_enqueued_time", "eh_offset", "eh_partition_id",
        ingest.alias("ingest_ts"),
    )


def required_present(contract: Contract = DEFAULT_CONTRACT) -> Column:
    """The Bronze expectations: every required wire field is non-NULL ("" passes)."""
    cond = ~F.col("is_corrupt")
    for f in contract.required:
        cond = cond & F.col(f.wire).isNotNull()
    return F.coalesce(cond, F.lit(False))


def validate(raw: DataFrame, contract: Contract = DEFAULT_CONTRACT,
             now: Column | None = None) -> DataFrame:
    """Raw rows with ``is_valid``, ``quarantine_reason`` and ``quarantine_ts``."""
    ts = now if now is not None else F.current_timestamp()
    ok = required_present(contract)
    return raw.select(
        "*",
        ok.alias("is_valid"),
        F.when(~ok, F.lit(QUARANTINE_REASON)).alias("quarantine_reason"),
        F.when(~ok, ts).alias("quarantine_ts"),
    )


def valid_rows(raw: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """``events_bronze_valid``: the raw columns of rows passing every expectation."""
    return raw.filter(required_present(contract))


def quarantine(raw: DataFrame, contract: Contract = DEFAULT_CONTRACT,
               now: Column | None = None) -> DataFrame:
    """``events_quarantine``: the exact complement, with reason and time."""
    ts = now if now is not None else F.current_timestamp()
    return raw.filter(~required_present(contract)).select(
        "*", F.lit(QUARANTINE_REASON).alias("quarantine_reason"), ts.alias("quarantine_ts"))


def expectation_metrics(raw: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Pass and fail counts per expectation, in one aggregation pass."""
    aggs = []
    for f in contract.required:
        aggs.append(F.count_if(F.col(f.wire).isNotNull()).alias(f"p_{f.wire}"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    counts = raw.agg(*aggs)
    rows = [F.struct(F.lit(f"{f.wire} IS NOT NULL").alias("rule"),
                     F.col(f"p_{f.wire}").alias("passed"),
                     (F.col("total") - F.col(f"p_{f.wire}")).alias("failed"))
            for f in contract.required]
    return counts.select(F.inline(F.array(*rows)))


def quarantine_triage(quarantined: DataFrame) -> DataFrame:
    """Malformed payloads versus records missing a required field."""
    cause = F.when(F.col("is_corrupt"), "malformed_payload").otherwise("missing_required_field")
    return (quarantined.select(cause.alias("cause"), "raw_payload")
            .groupBy("cause")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.countDistinct("raw_payload")
                  + F.max(F.col("raw_payload").isNull().cast("long"))).alias("distinct_payloads")))


def reason_code(contract: Contract = DEFAULT_CONTRACT) -> Column:
    """Why a quarantined delivery is held; absent and null fields differ only in its payload."""
    keys = F.map_keys(body_map(F.col("raw_payload")))
    absent = F.lit(False)
    for f in contract.required:
        absent = absent | ~F.array_contains(keys, f.wire)
    return (F.when(F.col("is_corrupt"), "parse_failure").when(absent, "contract_drift")
            .otherwise("missing_required_field"))


def quarantine_payload_samples(quarantined: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Every distinct payload held on a day for a reason, how often it came, and where its first delivery lies."""
    first = F.min(F.struct("eh_enqueued_time", "eh_partition_id", "eh_offset")).alias("first")
    return (quarantined.groupBy(F.to_date("eh_enqueued_time").alias("day"), reason_code(contract).alias("reason_code"),
                                F.col("raw_payload").alias("payload"))
            .agg(F.count(F.lit(1)).alias("deliveries"), first)
            .select("day", "reason_code", "payload", "deliveries", "first.eh_partition_id", "first.eh_offset"))


def quarantine_reason_codes(quarantined: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """A granular reason per quarantined delivery.

    ``contract_drift`` when a required key is absent from the object (renamed
    upstream), ``missing_required_field`` when it is present as JSON null,
    ``parse_failure`` when the body is not an object.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(f.wire).isNull(), F.lit(f.wire))
                                        for f in contract.required]))
    return quarantined.select(
        "eh_partition_id", "eh_offset", reason_code(contract).alias("reason_code"),
        F.when(F.col("is_corrupt"), F.array().cast("array<string>"))
         .otherwise(missing).alias("missing_fields"),
    )
