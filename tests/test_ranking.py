"""Tests for range-partitioned row numbering against a `row_number` window over each whole group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from metricloom.operators.ranking import with_row_number


@pytest.mark.parametrize("size", [0, 3000])
def test_row_numbers_are_consecutive_across_range_partitions_of_skewed_group(
    spark, settings, size
):
    settings({"spark.sql.shuffle.partitions": "13"})
    df = spark.range(size).selectExpr(
        "if(id % 10 < 7, NULL, id % 10) AS month",
        "nullif(id % 3, 0) AS installs",
        "concat('channel ', id) AS channel",
    )
    order_by = [F.desc("installs"), "channel"]
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("month").orderBy(*order_by))
    )
    actual = with_row_number(df, "place", order_by, ["month"])
    assert actual.orderBy("channel").collect() == expected.orderBy("channel").collect()
