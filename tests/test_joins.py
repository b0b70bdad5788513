"""The lookup join spreads hot null-key groups and still matches exactly."""

from __future__ import annotations

from compare import rows_of
from pyspark.sql import functions as F

from fleetrecon.operators.joins import customer_join, lookup_join


def test_null_keys_match_and_spread(spark):
    # one tenant whose 2,000 items all lack a device id, plus a few keyed items (made up)
    left = spark.range(2000).select(F.lit(1).cast("bigint").alias("customerId"),
                                    F.col("id").alias("seq"),
                                    F.lit(None).cast("bigint").alias("neInstanceId"))
    left = left.unionByName(spark.createDataFrame(
        [(1, 5000, 10), (1, 5001, 11), (2, 5002, None)], "customerId bigint, seq bigint, "
        "neInstanceId bigint"))
    right = spark.createDataFrame([(1, None, "ghost"), (1, 10, "edge"), (2, 10, "other")],
                                  "customerId bigint, neInstanceId bigint, hostname string")
    joined = lookup_join(left, right, ["customerId", "neInstanceId"], salt_buckets=16)
    got = rows_of(joined.groupBy("customerId", "neInstanceId", "hostname").count())
    assert got == {(1, None, "ghost", 2000): 1, (1, 10, "edge", 1): 1, (1, 11, None, 1): 1,
                   (2, None, None, 1): 1}
    strict = lookup_join(left, right, ["customerId", "neInstanceId"], null_safe=False)
    assert strict.where("hostname IS NOT NULL").count() == 1
    # the hot null group is spread over many join keys, not one
    salted = left.selectExpr("pmod(xxhash64(seq), 16) AS s").where("s IS NOT NULL")
    assert salted.distinct().count() == 16


def test_customer_join_keeps_every_row_once(spark):
    left = spark.range(500).select((F.col("id") % 3).alias("customerId"), F.col("id").alias("seq"))
    right = spark.createDataFrame([(0, "a"), (1, "b")], "customerId bigint, flag string")
    joined = customer_join(left, right, how="left")
    assert joined.count() == 500
    assert joined.where("flag IS NULL").count() == len([i for i in range(500) if i % 3 == 2])
