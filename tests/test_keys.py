from pyspark.sql import functions as F

from quaystar.operators.keys import assign_keys, first_per_key


def test_assign_keys_dense_ordered_and_stable(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 100003).alias("_seq"), F.lit("x").alias("v"))
    a = assign_keys(df, "k", ["_seq"], start=40)
    rows = a.orderBy("_seq").collect()
    assert [r.k for r in rows] == list(range(41, 5041))
    b = {r._seq: r.k for r in assign_keys(df, "k", ["_seq"], start=40).collect()}
    assert b == {r._seq: r.k for r in rows}


def test_assign_keys_on_position_pairs(spark):
    df = spark.createDataFrame([(p, o) for p in (2, 0, 1) for o in (5, 1, 3)], "partition int, offset bigint")
    rows = assign_keys(df, "k", ["partition", "offset"]).orderBy("k").collect()
    assert [(r.partition, r.offset) for r in rows] == sorted((p, o) for p in (2, 0, 1) for o in (5, 1, 3))


def test_assign_keys_empty(spark):
    df = spark.createDataFrame([], "_seq bigint")
    assert assign_keys(df, "k", ["_seq"]).count() == 0


def test_first_per_key_matches_brute_force_with_a_hot_key(spark):
    # One key holds a third of the rows.
    rows = [(("HOT" if i % 3 == 0 else f"K{i % 17}"), 1000 - i, f"a{i}") for i in range(900)]
    df = spark.createDataFrame(rows, "key string, _seq bigint, attr string")
    got = {r.key: (r._seq, r.attr) for r in first_per_key(df, "key", ["_seq"], ["attr"]).collect()}
    want = {}
    for k, seq, a in rows:
        if k not in want or seq < want[k][0]:
            want[k] = (seq, a)
    assert got == want
