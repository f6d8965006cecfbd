from __future__ import annotations

from pyspark.sql import functions as F

from paddock.operators.rows import deal_out


def test_a_larger_table_is_dealt_out_to_more_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS race_id", "id")
    dealt = deal_out(rows, "race_id", rows_a_task=50)
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.selectExpr("race_id", "spark_partition_id() AS task").distinct().count() == 100


def test_large_tables_keep_their_tasks(spark):
    dealt = deal_out(spark.range(3_000).toDF("race_id"), "race_id", rows_a_task=1_000)
    # so few bytes would be merged into one task
    assert dealt.select(F.spark_partition_id().alias("task")).distinct().count() == 4
