import os

import pytest

from bingewise import jobs
from bingewise.sources.schemas import CLEANED_TABLES
from bingewise.sources.tables import read_table, table_path


def rows_of(table):
    return sorted((tuple(map(str, row)) for row in table.collect()))


def test_importances_follow_the_exports(spark, odd_dir, tmp_path, monkeypatch):
    for name in CLEANED_TABLES:
        read_table(spark, odd_dir, name).write.parquet(table_path(str(tmp_path), name))
    jobs.train_churn_model(spark, str(tmp_path), n_trees=2)
    runs = []
    monkeypatch.setattr(jobs, "_train", lambda spark, data_dir, folder, n_trees=1000: runs.append(folder))
    known = jobs._latest_training_run(spark, str(tmp_path), up_to_date=True)
    assert not runs
    read_table(spark, odd_dir, "watch_sessions").limit(5).write.mode("append").parquet(table_path(str(tmp_path), "watch_sessions"))
    assert jobs._latest_training_run(spark, str(tmp_path)) == known
    assert jobs._latest_training_run(spark, str(tmp_path), up_to_date=True) == runs[0]
