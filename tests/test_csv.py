"""CSV line parsing: numbering across blocks, quoting rules, and the publish round trip."""

import csv
import os

from pyspark.sql import functions as F

from flightlake.sources import ontime_csv
from flightlake.sources.tables import read_table


def test_row_numbers_span_blocks(spark):
    # Made-up lines; tiny blocks force many blocks per file.
    rows = [("a.csv", o * 7, f"l{o}") for o in range(40)] + [("b.csv", o * 3, f"m{o}") for o in range(5)]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, line_text string")
    got = {(r.file_name, r.byte_offset): r.row_num
           for r in ontime_csv.number_rows(df, block_bytes=10).collect()}
    assert got == {(f, o): i + 1 for f, group in (("a.csv", range(0, 280, 7)), ("b.csv", range(0, 15, 3)))
                   for i, o in enumerate(group)}


def test_cells_follow_csv_quoting(spark):
    df = spark.createDataFrame([('x,"a, b",,"say ""hi""",\r',), ('"two\nlines",z',), ("",)], "line_text string")
    got = [r.c for r in df.select(ontime_csv.split_cells(F.col("line_text")).alias("c")).collect()]
    assert got == [["x", "a, b", "", 'say "hi"', ""], ["two\nlines", "z"], [""]]


def test_header_position_mapping(spark):
    rows = [("f.csv", 0, "DEST,MONTH,ORIGIN,YEAR"), ("f.csv", 20, "JFK,3,LAX"), ("f.csv", 40, "ORD,,BOS,2024")]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, line_text string")
    got = sorted((r.row_num, r.MONTH, r.ORIGIN, r.DEST, r.YEAR, r.DAY_OF_MONTH)
                 for r in ontime_csv.csv_records(df).collect())
    assert got == [(2, "3", "LAX", "JFK", None, None), (3, "", "BOS", "ORD", "2024", None)]


def test_published_bodies_round_trip(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "ontime_csv")
    events = ontime_csv.encode_events(lines)
    parsed = events.select("file_name", "row_num", F.from_json("body", "map<string,string>").alias("m"))
    records = ontime_csv.csv_records(lines)
    joined = parsed.join(records, ["file_name", "row_num"])
    assert joined.count() == records.count() == events.count()
    mismatch = joined.where(~F.col("m")["MONTH"].eqNullSafe(F.col("MONTH"))
                            | ~F.col("m")["ORIGIN_CITY_NAME"].eqNullSafe(F.col("ORIGIN_CITY_NAME"))
                            | ~(F.col("m")["_row_num"] == F.col("row_num").cast("string")))
    assert mismatch.count() == 0


def test_oversize_records_are_skipped(spark):
    df = spark.createDataFrame([("f", 1, "x" * 10, 10), ("f", 2, "x" * 11, 11)],
                               "file_name string, row_num long, body string, body_bytes long")
    ok, skipped = ontime_csv.split_unsendable(df, max_bytes=10)
    assert [r.row_num for r in ok.collect()] == [1]
    assert [r.row_num for r in skipped.collect()] == [2]


def test_cells_match_the_csv_module(spark):
    # Made-up lines: blank first cells, long quoted cells, many doubled quotes.
    lines = [",a,b", ",,", '"",x', 'a,"' + "long, " * 40_000 + '",b', '"' + '""' * 20_000 + '",end', 'x,"y"']
    df = spark.createDataFrame([(line,) for line in lines], "line_text string")
    got = [r.c for r in df.select(ontime_csv.split_cells(F.col("line_text")).alias("c")).collect()]
    csv.field_size_limit(10 ** 7)
    assert got == [next(csv.reader([line])) for line in lines]


def test_repeated_header_name(spark):
    df = spark.createDataFrame([("f", 0, "A,A,B"), ("f", 9, "1,2,3")], "file_name string, byte_offset long, line_text string")
    assert ontime_csv.encode_events(df).first().body == '{"A":"1","B":"3","_row_num":2}'
