from bingewise.operators.encoding import one_hot_long


def test_indicators_of_each_level_but_the_first(spark):
    df = spark.createDataFrame([("u1", "b", "x"), ("u2", "a", None), ("u3", None, "x"), ("u4", "c", "x")], "id string, p string, q string")
    got = {(r.id, r.column_name, r.level): r.indicator for r in one_hot_long(df, "id", ["p", "q"]).collect()}
    held = {("u1", "b"), ("u4", "c")}
    assert got == {(u, "p", v): int((u, v) in held) for u in ("u1", "u2", "u3", "u4") for v in "bc"}
    assert one_hot_long(df.where("id is null"), "id", ["p"]).count() == 0


def test_number_of_levels_is_not_limited(spark):
    df = spark.range(12_000).selectExpr("id", "cast(id as string) as p")
    one = one_hot_long(df, "id", ["p"]).where("id = 7")
    assert one.count() == 11_999 and [r.level for r in one.where("indicator = 1").collect()] == ["7"]
