"""The Silver table: Parquet partitioned by (month, day_of_month).

Both partition columns are part of the business key, so a flight never moves
between partitions and an upsert only has to rewrite the partitions its
updates touch.  Parquet has no transactions, so the merged partitions are
first written whole to a commit folder beside the table and then copied over
the old ones, after which the commit folder goes.  A run that stops in between
leaves it, and the next upsert copies it again before anything else.  One writer
at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.operators.silver import VERSION_ORDER, dedup_latest, silver_columns

PARTITIONS = ["month", "day_of_month"]


def silver_schema(contract: Contract = DEFAULT_CONTRACT) -> str:
    types = {f.column: ("int" if f.dtype == "int" else "string") for f in contract.fields}
    cols = [f"{c} {types[c]}" for c in contract.columns]
    cols += ["eh_enqueued_time timestamp", "eh_offset bigint", "eh_partition_id int",
             "ingest_ts timestamp", "refreshed_at timestamp"]
    return ", ".join(cols)


def located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = located(spark, path)
    return fs.exists(p)


def read_silver(spark: SparkSession, path: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    return (spark.read.schema(silver_schema(contract)).parquet(path)
            .select(*silver_columns(contract)))


def write_silver(df: DataFrame, path: str, contract: Contract = DEFAULT_CONTRACT,
                 mode: str = "overwrite") -> None:
    """Writes whole partitions; a day with many flights is split over several tasks."""
    (df.select(*silver_columns(contract)).hint("rebalance", *PARTITIONS)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def _commits(path: str) -> str:
    return path.rstrip("/") + "_commits"


def apply_commit(spark: SparkSession, path: str, commit: str, contract: Contract = DEFAULT_CONTRACT) -> None:
    """Copies a whole commit folder over the partitions it holds, empties those it names without rows, and marks it as applied."""
    rows = spark.read.schema(silver_schema(contract)).parquet(f"{commit}/rows")
    write_silver(rows, path, contract)
    if exists(spark, f"{commit}/emptied"):
        # as many rows as there are days, at most
        for month, day in spark.read.schema("month int, day_of_month int").parquet(f"{commit}/emptied").collect():
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(PARTITIONS, (month, day)))
            if exists(spark, f"{path}/{folder}"):
                rows.drop(*PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    fs, marker = located(spark, f"{commit}/_APPLIED")
    fs.create(marker).close()


def finish_commits(spark: SparkSession, path: str, contract: Contract = DEFAULT_CONTRACT) -> None:
    """Applies the commit that an interrupted run wrote but did not copy to the end, if there is one."""
    fs, folder = located(spark, _commits(path))
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        commit = status.getPath().toString()
        if exists(spark, f"{commit}/rows/_SUCCESS") and not exists(spark, f"{commit}/_APPLIED"):
            apply_commit(spark, path, commit, contract)


def rewrite_partitions(spark: SparkSession, path: str, rows: DataFrame, emptied: DataFrame | None = None,
                       contract: Contract = DEFAULT_CONTRACT) -> None:
    """Replaces the partitions of ``rows`` by them, and those listed in ``emptied`` by nothing, as one commit."""
    commit = f"{_commits(path)}/{uuid.uuid4().hex}"
    if emptied is not None:
        emptied.write.parquet(f"{commit}/emptied")
    rows.write.parquet(f"{commit}/rows")
    apply_commit(spark, path, commit, contract)
    fs, folder = located(spark, commit)
    fs.delete(folder, True)


def partitions_of(rows: DataFrame) -> Column:
    """A condition on month and day that holds for the partitions of ``rows``, for Spark to prune by.

    The dates of a calendar are listed, 372 at most; all impossible ones, NULL included, count as one.
    """
    real = F.coalesce(F.col("month").between(1, 12) & F.col("day_of_month").between(1, 31), F.lit(False))
    found = rows.select(F.when(real, F.struct(*PARTITIONS)).alias("date")).distinct().collect()
    days: dict[int, list[int]] = {}
    for row in found:
        if row.date:
            days.setdefault(row.date.month, []).append(row.date.day_of_month)
    touched = ~real if any(row.date is None for row in found) else F.lit(False)
    for month, of_month in days.items():
        touched = touched | ((F.col("month") == month) & F.col("day_of_month").isin(of_month))
    return touched


def upsert(spark: SparkSession, path: str, updates: DataFrame, contract: Contract = DEFAULT_CONTRACT,
           refreshed_at: Column | None = None) -> None:
    """Merge accepted typed rows into the Silver table at ``path``.

    New keys are inserted, older versions replaced, everything else is left
    as it is.  If the update is the version that is stored, its values count: a
    plain replay writes nothing, but a wider contract or a new typing rule comes
    through.  Only the partitions of the updates are read.
    """
    ts = refreshed_at if refreshed_at is not None else F.current_timestamp()
    incoming = dedup_latest(updates.withColumn("refreshed_at", ts).select(*silver_columns(contract)),
                            contract.key_columns)
    if not exists(spark, path):
        write_silver(incoming, path, contract)
        return
    finish_commits(spark, path, contract)
    incoming = incoming.checkpoint()
    key, version, values = (F.struct(*c) for c in (contract.key_columns, VERSION_ORDER, contract.columns))
    current = read_silver(spark, path, contract)
    stored = (current.where(partitions_of(incoming))
              .select(key.alias("stored_key"), version.alias("stored_version"), values.alias("stored_values")))
    newer = (incoming.join(stored, key == F.col("stored_key"), "left")
             .where(F.col("stored_key").isNull() | (version > F.col("stored_version"))
                    | ((version == F.col("stored_version")) & (values != F.col("stored_values"))))
             .select(*incoming.columns).checkpoint())
    if newer.isEmpty():
        return
    kept = current.where(partitions_of(newer)).join(newer.select(key.alias("new_key")), key == F.col("new_key"), "left_anti")
    rewrite_partitions(spark, path, kept.unionByName(newer), contract=contract)


def replace_flights(spark: SparkSession, path: str, keys: DataFrame, rows: DataFrame, contract: Contract = DEFAULT_CONTRACT,
                    refreshed_at: Column | None = None) -> DataFrame:
    """Makes ``rows`` all that the table holds of the flights in ``keys``; the other flights stay.

    ``rows`` has at most one row per flight.  Flights that are as they should be are not written.  Returns the
    changed flights: their key, the version stored ``before`` and the version ``after``, NULL where there is none.
    """
    finish_commits(spark, path, contract)
    ts = refreshed_at if refreshed_at is not None else F.current_timestamp()
    key, version, values = (F.struct(*c) for c in (contract.key_columns, VERSION_ORDER, [*contract.columns, *VERSION_ORDER]))
    keys = keys.select(*contract.key_columns).distinct().checkpoint()
    current = read_silver(spark, path, contract)
    stored = current.where(partitions_of(keys)).select(key.alias("stored_key"), version.alias("before"), values.alias("stored"))
    wanted = rows.withColumn("refreshed_at", ts).select(key.alias("wanted_key"), version.alias("after"), values.alias("wanted"),
                                                        F.struct(*silver_columns(contract)).alias("row"))
    changed = (keys.select(key.alias("key")).join(stored, F.col("key") == F.col("stored_key"), "left")
               .join(wanted, F.col("key") == F.col("wanted_key"), "left")
               .where(~F.col("stored").eqNullSafe(F.col("wanted"))).select("key", "before", "after", "row").checkpoint())
    if not changed.isEmpty():
        days = changed.select("key.*")
        kept = current.where(partitions_of(days)).join(changed.select("key"), key == F.col("key"), "left_anti")
        new = kept.unionByName(changed.where("row is not null").select("row.*"))
        left = new.select(F.struct(*PARTITIONS).alias("day")).distinct()
        emptied = days.select(F.struct(*PARTITIONS).alias("touched")).distinct().join(left, F.col("touched") == F.col("day"), "left_anti")
        rewrite_partitions(spark, path, new, emptied.select("touched.*"), contract)
    return changed.select("key.*", "before", "after")


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``files`` and ``bytes`` of each partition, from the data files found at ``path``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return (found.groupBy(*[F.col(c).cast("int").alias(c) for c in PARTITIONS])
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def compact_silver(spark: SparkSession, path: str, out: str, contract: Contract = DEFAULT_CONTRACT,
                   target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrites the table at ``path`` to the new location ``out`` in as few files as ``target_bytes`` allows.

    Each partition gets one file for every ``target_bytes`` that it holds, and never more files than it had.
    Returns the rows of each partition with its files and bytes before and after.
    """
    before = stored_files(spark, path)
    parts = before.select(*[F.col(c).alias(f"old_{c}") for c in PARTITIONS],
                          F.least("files", F.ceil(F.col("bytes") / target_bytes)).alias("parts"))
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in PARTITIONS]
    table = read_silver(spark, path, contract)
    (table.join(F.broadcast(parts), same)  # one row per day
     .withColumn("part", F.pmod(F.xxhash64(*contract.key_columns), F.col("parts")))
     .repartition(*PARTITIONS, "part").select(*table.columns)
     .write.partitionBy(*PARTITIONS).parquet(out))
    rows = read_silver(spark, out, contract).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    for name, files in (("before", before), ("after", stored_files(spark, out))):
        files = files.select(*[F.col(c).alias(f"{name}_{c}") for c in PARTITIONS], F.col("files").alias(f"files_{name}"),
                             F.col("bytes").alias(f"bytes_{name}"))
        rows = rows.join(files, [F.col(c).eqNullSafe(F.col(f"{name}_{c}")) for c in PARTITIONS])
    return rows.select(*PARTITIONS, "rows", "files_before", "bytes_before", "files_after", "bytes_after")
