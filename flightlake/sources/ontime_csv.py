"""Raw on-time CSV files held as lines: numbering, parsing and header checks.

Input rows are ``(file_name, byte_offset, line_text)``; a row is one CSV
record (a quoted value may span a line break).  Each file's first row is its
header and values follow by header position, so files with extra, missing or
swapped columns still map onto the wire fields by name.

Cells are split with one JVM regular expression, never per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.sources.silver_table import exists
from flightlake.sources.tables import ENVELOPE_SCHEMA

# One cell after its comma: a quoted value (doubled quotes inside) or a run of non-commas.
# Possessive repeats keep long cells from exhausting the matcher's stack.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
EXTRA_COLUMNS = ["YEAR"]


def split_cells(line: Column) -> Column:
    """CSV cells of a line as text: quotes removed, doubled quotes undone, a trailing CR dropped."""
    text = F.regexp_replace(line, r"\r\z", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)

    def unquote(c):
        quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
        inner = F.regexp_replace(F.regexp_extract(c, r'(?s)^"(.*)"$', 1), '""', '"')
        return F.when(quoted, inner).otherwise(c)

    return F.transform(raw, unquote)


def number_rows(lines: DataFrame, block_bytes: int = 1 << 26) -> DataFrame:
    """``row_num``: 1-based position of each row within its file by byte offset.

    Rows are grouped into fixed byte ranges (blocks) of each file.  A window
    numbers rows inside a block, so no task ever orders more than one block
    even when a single file holds a large share of all rows; the running
    count of earlier blocks, computed over one row per block, is added.
    """
    blocked = lines.withColumn("_blk", F.floor(F.col("byte_offset") / F.lit(block_bytes)).cast("long"))
    counts = blocked.groupBy("file_name", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_name", "_blk",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = Window.partitionBy("file_name", "_blk").orderBy("byte_offset")
    return (blocked.withColumn("_local", F.row_number().over(local))
            .join(starts, ["file_name", "_blk"])
            .withColumn("row_num", (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_blk", "_local", "_before"))


def with_headers(lines: DataFrame) -> DataFrame:
    """Numbered data rows with their cells and their file's header cells; a file's first row, at byte 0, is its header."""
    cells = split_cells(F.col("line_text"))
    headers = lines.where(F.col("byte_offset") == 0).select("file_name", cells.alias("header"))
    return number_rows(lines).where(F.col("row_num") > 1).withColumn("cells", cells).join(headers, "file_name")


def cell(name: str) -> Column:
    """The cell under header ``name``; NULL when the header lacks it or the row is short."""
    return F.get(F.col("cells"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)


def csv_records(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """One text row per record: file, row number and the header-mapped wire fields."""
    fields = [f.wire for f in contract.flight_fields] + EXTRA_COLUMNS
    return with_headers(lines).select("file_name", "row_num", *[cell(w).alias(w) for w in fields])


def encode_events(lines: DataFrame) -> DataFrame:
    """Each record as a JSON object of header name -> cell text plus ``_row_num``.

    Empty cells stay ``""``; missing trailing cells become JSON null.
    Of columns with the same name the first counts.
    """
    recs = with_headers(lines)
    names = F.array_distinct("header")
    values = F.transform(names, lambda h: F.get(F.col("cells"), F.array_position(F.col("header"), h).cast("int") - 1))
    obj = F.to_json(F.map_from_arrays(names, values))
    body = F.when(F.size("header") == 0, F.concat(F.lit('{"_row_num":'), F.col("row_num"), F.lit("}"))) \
        .otherwise(F.concat(F.expr("substring(_obj, 1, length(_obj) - 1)"),
                            F.lit(',"_row_num":'), F.col("row_num"), F.lit("}")))
    return (recs.withColumn("_obj", obj)
            .select("file_name", "row_num", body.alias("body"))
            .withColumn("body_bytes", F.octet_length("body").cast("long")))


def split_unsendable(events: DataFrame, max_bytes: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """(events that fit the log's size limit, the oversize ones that are skipped)."""
    fits = F.col("body_bytes") <= max_bytes
    return events.where(fits), events.where(~fits)


def to_envelope(events: DataFrame, last_offsets: dict[int, int] | None = None, partitions: int = 4,
                block_rows: int = 1 << 16) -> DataFrame:
    """Keyless log envelopes: partition by hash, offsets that go on from each partition's last one, the send time.

    Offsets have no gaps.  As with row numbers, a window counts within blocks of a file, and
    only one row per block is summed up across them.
    """
    last_offsets = last_offsets or {}
    dealt = events.select(F.pmod(F.xxhash64("file_name", "row_num"), F.lit(partitions)).cast("int").alias("partition_id"),
                          "file_name", F.floor(F.col("row_num") / block_rows).alias("block"), "row_num", "body")
    block = ["partition_id", "file_name", "block"]
    earlier = Window.partitionBy("partition_id").orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*block).agg(F.count(F.lit(1)).alias("n"))
              .select(*block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    first = F.coalesce(*[F.when(F.col("partition_id") == p, last_offsets.get(p, -1) + 1) for p in range(partitions)])
    return (dealt.withColumn("place", F.row_number().over(Window.partitionBy(*block).orderBy("row_num")) - 1)
            .join(starts, block)
            .select("partition_id", (first + F.col("before") + F.col("place")).cast("long").alias("event_offset"),
                    F.current_timestamp().alias("enqueued_time"), F.lit(None).cast("string").alias("event_key"),
                    F.col("body").alias("event_body")))


def append_to_log(events: DataFrame, log_folder: str) -> None:
    """Appends events to a log folder, each partition's offsets going on from its last; one publisher at a time."""
    spark = events.sparkSession
    last = {}
    if exists(spark, log_folder):
        log = spark.read.schema(ENVELOPE_SCHEMA).parquet(log_folder)
        last = dict(log.groupBy("partition_id").agg(F.max("event_offset")).collect())  # one row per log partition
    to_envelope(events, last).write.mode("append").parquet(log_folder)


def header_check(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per file: contract fields missing from the header, extra names, order, record count."""
    wanted = F.array(*[F.lit(f.wire) for f in contract.flight_fields])
    heads = (lines.where(F.col("byte_offset") == 0)
             .select("file_name", split_cells(F.col("line_text")).alias("h")))
    counts = lines.groupBy("file_name").agg(F.count_if(F.col("byte_offset") != 0).alias("records"))
    present_h = F.filter("h", lambda x: F.array_contains(wanted, x))
    present_c = F.filter(wanted, lambda x: F.array_contains(F.col("h"), x))
    return heads.join(counts, "file_name").select(
        "file_name",
        F.filter(wanted, lambda x: ~F.array_contains(F.col("h"), x)).alias("missing_fields"),
        F.filter("h", lambda x: ~F.array_contains(wanted, x)).alias("extra_fields"),
        (present_h != present_c).alias("reordered"),
        "records")
