"""Test that the salted join matches a plain join and reduces partition skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, spark_partition_id

from tests.builders import create_df
from tests.comparing import rows
from windrow.operators.hot_keys import join_salted
from windrow.session import overriding

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize(
    "options", [{}, {"rows_per_salt": 3}, {"rows_per_salt": 3, "salted_keys": 1}]
)
def test_salted_join_matches_plain_join(spark, options):
    join_keys = [0.0, -0.0] * 10 + [1.5] * 7 + [None] * 5 + [2.5, 9.0]
    left = create_df(
        spark, "id int, place double", [*enumerate(join_keys), *[(99, 1.5)] * 4]
    )
    left = left.withColumn("tags", create_map("id", "id"))
    right = create_df(
        spark,
        "place double, fact string",
        [(0.0, "a"), (0.0, "b"), (1.5, "c"), (2.5, "d"), (None, "e")],
    )
    salted_df = join_salted(left, right, ["place"], **options)
    plain_df = left.join(right, "place")
    assert salted_df.columns == plain_df.columns
    assert rows(salted_df, "id", "fact") == rows(plain_df, "id", "fact")


def test_returns_no_rows_when_either_side_is_empty(spark):
    skewed_df = spark.range(10).select(lit(1).alias("key"), "id")
    assert join_salted(
        skewed_df, skewed_df.select("key").limit(0), ["key"], rows_per_salt=2
    ).isEmpty()
    assert join_salted(
        skewed_df.limit(0), skewed_df.select("key"), ["key"], rows_per_salt=2
    ).isEmpty()


def test_spreads_hot_key_across_partitions(spark):
    def get_max_partition_size(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    left = spark.range(30_000).withColumn("key", expr("IF(id % 3 = 0, 0, id)"))
    right = spark.range(30_000).toDF("key")
    with overriding(spark, SHUFFLE_JOIN_CONF):
        assert get_max_partition_size(left.join(right, "key")) > 10_000
        assert (
            get_max_partition_size(join_salted(left, right, ["key"], rows_per_salt=50))
            < 5_000
        )
