from __future__ import annotations

from clinicframe.operators.joins import join_counted, spread_left_join


def test_equals_a_plain_left_join(spark):
    big = spark.createDataFrame([(None, i) for i in range(500)] + [("hot", i) for i in range(500)] + [("x", 1), ("none", 2)], "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("x", "c"), (None, "d")], "k string, w string")
    rows = lambda df: sorted(map(str, df.select("k", "v", "w").collect()))
    assert rows(spread_left_join(big, small, "k")) == rows(big.join(small, "k", "left"))
    rows = lambda df: sorted(map(str, df.select("k", "v").collect()))
    assert rows(spread_left_join(big, small, "k", "left_anti")) == rows(big.join(small, "k", "left_anti"))


def test_counted_join_equals_a_plain_one(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(900)] + [(f"k{i % 90}", i) for i in range(270)] + [(None, 1)], "k string, v int")
    found = rows.groupBy("k").count().withColumnRenamed("count", "n").filter("k != 'k7'").selectExpr("k", "n", "upper(k) w")
    for how in ("inner", "left_semi"):
        plain = rows.join(found.drop("n"), "k", how)
        joined = join_counted(rows, found, ["k"], how, share=100)
        assert joined.columns == plain.columns and sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
