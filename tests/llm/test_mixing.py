"""Mixing sources: quotas against seats given one by one, and the laws of a mix."""

import random

import pytest

from bingewise.llm.mixing import apportion, mix_sources, source_targets


def test_seats_go_to_the_highest_quotient(spark):
    draw = random.Random(1)
    units = [
        (group, unit, draw.choice([0.0, 1.0, 5.0, 12345.5, draw.random() * 1e6]), 7 * group)
        for group in range(12) for unit in range(draw.randint(1, 30))
    ]
    want = {(group, unit): 0 for group, unit, _, _ in units}
    votes = {(group, unit): n for group, unit, n, _ in units}
    for group in range(12):
        ours = [key for key in want if key[0] == group]
        for _ in range(7 * group if any(votes[key] for key in ours) else 0):
            want[max(ours, key=lambda key: (votes[key] / (2 * want[key] + 1), -key[1]))] += 1
    frame = spark.createDataFrame(units, "party int, unit int, votes double, seats long")
    got = apportion(frame, "party", "unit", "votes", "seats").collect()
    assert {(row["party"], row["unit"]): row["quota"] for row in got} == want


def test_targets_share_out_what_small_sources_cannot_use(spark):
    rows = [("a", 3, 100), ("b", 1, 1000), ("c", 2, 900), ("none", None, 50), ("zero", 0, 50)]
    totals = spark.createDataFrame(rows, "source string, weight int, source_size long")
    got = {row["source"]: row["target"] for row in source_targets(totals, 1.0, 2).collect()}
    # a stops at 200; b and c share the other 1900 one to two, of which c uses all it may
    assert got == pytest.approx({"a": 200, "b": 1900 / 3, "c": 3800 / 3, "none": 0, "zero": 0})


@pytest.mark.parametrize("shard_words", [1 << 24, 500])
def test_a_mix_meets_its_targets(spark, shard_words):
    draw = random.Random(2)
    rows = [(key % 900, draw.choice(["a", "a", "a", "b", None]), draw.choice([0, 3, 40, 90]), "clash") for key in range(1000)]
    rows += [(5000, "b", 20_000, "clash"), (None, None, 7, "clash"), (None, None, 7, "clash")]
    sizes = spark.createDataFrame(rows, "key long, source string, size long, target string")
    weights = spark.createDataFrame([("a", 2), ("b", 1), (None, 5)], "source string, weight int")
    mix = mix_sources(sizes, weights, shard_words=shard_words).collect()
    again = mix_sources(sizes.repartition(5), weights, shard_words=shard_words).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert sorted(str((row["key"], row["source"], row["size"])) for row in mix) == sorted(str(row[:3]) for row in rows)
    for source in ("a", "b", None):
        ours = [row for row in mix if row["source"] == source]
        assert sum(row["size"] for row in ours) == ours[0]["source_size"]
        assert sum(row["taken"] for row in ours) == pytest.approx(ours[0]["target"], rel=0.02)
    for row in mix:
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["taken"] == row["copies"] * row["size"] + sum(end - start for start, end in row["parts"])
        assert all(0 <= start < end <= row["size"] for start, end in row["parts"])


def test_an_empty_table_gives_an_empty_mix(spark):
    sizes = spark.createDataFrame([], "key long, source string, size long")
    assert mix_sources(sizes, spark.createDataFrame([], "source string, weight int")).count() == 0
