"""Rows left out by a list of ids, without moving the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.operators.membership import with_likely, without


def test_rows_without_listed_ids_stay_where_they_are(spark):
    rows = spark.range(20_000).select(F.col("id").cast("int").alias("doc_id"), F.lit("kept").alias("map"))
    rows = rows.union(rows.where("doc_id < 5")).union(spark.createDataFrame([(None, "none")], "doc_id int, map string"))
    ids = spark.range(0, 20_000, 100).select(F.col("id").alias("doc_id"))
    likely = with_likely(rows, ids).where("likely").select("row.*")
    assert likely.join(ids, "doc_id", "left_semi").count() == 201
    assert likely.count() < 201 + 20_000 // 5
    left = without(rows, ids)
    assert left.schema.names == rows.schema.names
    assert sorted(map(str, left.collect())) == sorted(map(str, rows.join(ids, "doc_id", "left_anti").collect()))
    assert without(rows, ids.limit(0)).count() == rows.count()
