"""Shared audiences against a count over all pairs, and the fill that ends the cleaning run."""
from bingewise.plans.filled_values import Fill, _marked_values, fill_caught, find_fills


def test_the_catch_all_fills_only_what_it_caught(spark):
    rows = spark.createDataFrame([(None, None, None), ("TV", 2.0, "x")], "device_type string, rating double, review_text string")
    fills = [
        Fill("title_reviews", "device_type", "catch-all", 1, None, "Unknown"),
        Fill("title_reviews", "rating", "catch-all", 1, 3.5, None),
        Fill("title_reviews", "review_text", "own", 1, None, ""),
        Fill("titles", "review_text", "catch-all", 1, None, "Unknown"),
    ]
    found = {tuple(row) for row in fill_caught(rows, "title_reviews", fills).collect()}
    assert found == {("Unknown", 3.5, None), ("TV", 2.0, "x")}


def test_gaps_are_counted_without_values_and_known_medians_are_taken(spark):
    rows = spark.createDataFrame(
        [("r1", "TV", 2.0), ("r2", None, None), ("r2", None, None), ("r3", "Tablet", float("nan"))],
        "review_id string, device_type string, sentiment_score double",
    )
    assert set(map(tuple, _marked_values(rows, "title_reviews").collect())) == {("r1", "", 0.0), ("r2", None, None), ("r3", "", None)}
    device = Fill("title_reviews", "device_type", "catch-all", 1, None, "Unknown")
    for known, median in (({"title_reviews": {"sentiment_score": 7.0}}, 7.0), (None, 2.0)):
        found = find_fills(lambda name: rows, ["title_reviews"], known)
        assert found == [device, Fill("title_reviews", "sentiment_score", "own", 2, median, None)]
