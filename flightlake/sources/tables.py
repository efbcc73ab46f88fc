"""Named Parquet tables under one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightlake.contract import Contract, contract_from_table

ENVELOPE_SCHEMA = ("partition_id int, event_offset bigint, enqueued_time timestamp, "
                   "event_key string, event_body string")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_contract(spark: SparkSession, root: str) -> Contract:
    """The contract from ``contract_fields`` in ``root``."""
    return contract_from_table(read_table(spark, root, "contract_fields"))
