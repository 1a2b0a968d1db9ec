"""The salted join returns exactly the plain join's rows, with or without a heavy key."""

from pyspark.sql import functions as F

from murmuration.operators.joins import heavy_keys, salted_join


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # Made-up visitors: "crawler" holds half of all visits and registered twice.
    visits = [(i, "crawler" if i % 2 == 0 else f"v{i % 7}") for i in range(400)]
    regs = [(100, "crawler"), (101, "crawler"), (102, "v1"), (103, "v3"), (104, "nobody")]
    v = spark.createDataFrame(visits, "visit_id long, uuid string")
    r = spark.createDataFrame(regs, "reg_id long, uuid string")
    assert [row["uuid"] for row in heavy_keys(v, "uuid", 0.2).collect()] == ["crawler"]
    got = sorted(tuple(x) for x in salted_join(v, r, "uuid", salts=8, hot_fraction=0.2).select("visit_id", "reg_id").collect())
    want = sorted(tuple(x) for x in v.join(r, "uuid").select("visit_id", "reg_id").collect())
    assert got == want and len(got) == 200 * 2 + len([1 for i in range(400) if i % 2 and i % 7 in (1, 3)])


def test_salted_left_join_keeps_unmatched_rows(spark):
    v = spark.createDataFrame([(i, "hot" if i < 8 else "cold") for i in range(10)], "visit_id long, uuid string")
    r = spark.createDataFrame([(1, "hot")], "reg_id long, uuid string")
    got = salted_join(v, r, "uuid", salts=4, hot_fraction=0.5, how="left")
    assert got.count() == 10 and got.where(F.col("reg_id").isNull()).count() == 2
