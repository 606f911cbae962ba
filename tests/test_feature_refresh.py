import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bingewise.plans import features_sql
from bingewise.plans.pipeline import ServiceData
from bingewise.sources.tables import table_path
from bingewise.streaming.feature_refresh import LOG_KEYS, ChurnFeatureRefresh
from tests.compare import assert_same_rows


def test_batches_replays_late_parents_and_a_moved_snapshot(spark, odd_dir, duck_odd, tmp_path):
    source = str(tmp_path / "source")
    halves = {}
    for log in LOG_KEYS:
        os.makedirs(table_path(source, log))
        rows = pq.read_table(table_path(odd_dir, log))
        if log == "watch_sessions":
            rows = rows.sort_by("logged_at")
        middle = rows.num_rows // 2
        pq.write_table(rows.slice(0, middle), f"{table_path(source, log)}/a.parquet")
        halves[log] = rows.slice(middle)

    data = ServiceData(spark, odd_dir)
    root = str(tmp_path / "state")
    early = F.xxhash64("user_id") % 3 == 0
    few_titles = data.movie_ids.where(F.xxhash64("movie_id") % 2 == 0)
    ChurnFeatureRefresh(spark, root, data.subscribers.where(early), few_titles, "2025-06-30").run(source)

    for log, rows in halves.items():
        pq.write_table(rows, f"{table_path(source, log)}/b.parquet")
    refresh = ChurnFeatureRefresh(spark, root, data.subscribers, data.movie_ids)
    refresh.run(source)
    refresh.process_batch("rec_events", data.raw("rec_events"), 1)  # a batch that comes again
    refresh.process_batch("rec_events", data.raw("rec_events"), 7)  # its rows under a new number
    for snapshot in ("2025-12-31", "2025-03-31"):
        refresh.snapshot = snapshot
        sql = features_sql.BUILD_CHURN_FEATURES_SQL.replace("2025-12-31", snapshot)
        assert_same_rows(refresh.features(), duck_odd, sql, key=["user_id"])
