"""Table layout: preview reads and compaction into clustered files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview_table(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table, as a cheap smoke read (the scan stops early)."""
    return df.limit(n)


def compact_and_cluster(df: DataFrame, path: str, cluster_by: list[str], n_files: int = 8) -> None:
    """Rewrite ``df`` into at most ``n_files`` files at a new ``path``.

    Range partitioning on the cluster columns gives each file a contiguous
    key range (so min/max statistics prune well), and rows are sorted by the
    same columns inside each file.  The source is never rewritten in place.
    """
    (df.repartitionByRange(n_files, *cluster_by).sortWithinPartitions(*cluster_by)
     .write.mode("errorifexists").parquet(path))
