"""A damaged copy is told apart from its source key by key, and repaired."""

from pyspark.sql import functions as F

from txnlake.operators.copies import copy_differences, differing_ranges, repaired


def test_one_lost_row_among_a_million_is_found_in_one_range(spark):
    source = spark.range(1_000_000).select("id", (F.col("id") % 7).alias("v"))
    copy = source.filter("id <> 654321")
    assert [r[0] for r in differing_ranges(source, copy, "id").collect()] == [654321 // 1024]
    assert list(map(tuple, copy_differences(source, copy, "id").collect())) == [(654321, "missing")]


def test_every_kind_of_difference_is_named_and_mended(spark):
    fields = "id long, a string, b string"
    source = spark.createDataFrame([(-1, None, "x"), (2, "a", None), (3, None, None), (4, "a", "b"), (5000, "a", "b")], fields)
    rows = [(-1, "x", None), (2, "a", None), (3, None, None), (3, None, None), (5000, "a", "b"), (6, "a", "b"), (6, "a", "b"), (7, "", "")]
    copy = spark.createDataFrame(rows, fields)
    found = copy_differences(source, copy, "id", width=10)
    assert dict(map(tuple, found.collect())) == {-1: "changed", 3: "repeated", 4: "missing", 6: "extra", 7: "extra"}
    mended = repaired(source, copy, found, "id")
    assert mended.exceptAll(source).count() == source.exceptAll(mended).count() == 0
    assert copy_differences(source, source.orderBy(F.desc("id")), "id").count() == 0
