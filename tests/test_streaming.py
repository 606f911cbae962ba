import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bingewise.streaming import streaming_sql
from bingewise.streaming.monitors import RecClickThroughStream, SearchFailureStream
from bingewise.streaming.state import read_all_committed, write_version
from bingewise.streaming.watch import WatchStream
from tests.compare import assert_same_rows


def _split_by_arrival(src: str, folder: str, parts: int, order: str = "logged_at") -> list[str]:
    """Write the log as ``parts`` files in arrival order."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def watch_run(spark, sf_dir, tmp_path_factory):
    """Three arrival-ordered files; the stream stops after two and resumes."""
    base = tmp_path_factory.mktemp("watch")
    staging = base / "staging"
    source = base / "source"
    staging.mkdir()
    source.mkdir()
    files = _split_by_arrival(os.path.join(sf_dir, "watch_sessions.parquet"), str(staging), 3)
    stream = WatchStream(spark, str(base / "out"))
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    stream.run(str(source))
    os.link(files[2], source / os.path.basename(files[2]))
    resumed = WatchStream(spark, str(base / "out"))
    resumed.run(str(source))
    resumed.run(str(source))  # nothing new: a rerun must change nothing
    return resumed


def test_ingest_keeps_first_delivery_once(watch_run, duck):
    assert_same_rows(watch_run.stored_sessions(), duck, streaming_sql.STREAM_WATCH_INGEST_SQL, key=["session_id"])


def test_daily_views_with_lateness_allowance(watch_run, duck):
    assert_same_rows(
        watch_run.daily_result(), duck, streaming_sql.STREAM_DAILY_TITLE_VIEWS_SQL, key=["watch_date", "movie_id"]
    )


def test_user_state_upserts(watch_run, duck):
    assert_same_rows(watch_run.user_state(), duck, streaming_sql.STREAM_USER_ENGAGEMENT_STATE_SQL, key=["user_id"])


def test_a_backlog_of_files_out_of_order_loses_no_views(spark, sf_dir, duck, tmp_path):
    table = pq.read_table(os.path.join(sf_dir, "watch_sessions.parquet"))
    source = tmp_path / "source"
    source.mkdir()
    last = pc.utf8_slice_codeunits(pc.utf8_reverse(table["session_id"]), 0, 1)
    for i, ends in enumerate(("0123", "4567")):
        pq.write_table(table.filter(pc.is_in(last, pa.array(list(ends)))), source / f"part-{i}.parquet")
    pq.write_table(table.filter(pc.invert(pc.is_in(last, pa.array(list("01234567"))))), source / "part-2.parquet")
    stream = WatchStream(spark, str(tmp_path / "out"))
    stream.run(str(source))
    assert_same_rows(
        stream.daily_result(), duck, streaming_sql.STREAM_DAILY_TITLE_VIEWS_SQL, key=["watch_date", "movie_id"]
    )


def test_a_backlog_of_files_is_one_batch(spark, sf_dir, tmp_path):
    files = _split_by_arrival(os.path.join(sf_dir, "search_events.parquet"), str(tmp_path), 3, "search_date")
    stream = SearchFailureStream(spark, str(tmp_path / "out"))
    stream.run(f"{os.path.dirname(files[0])}/part-*.parquet")
    assert len(os.listdir(stream.state_dir)) == 1


def test_search_failure_monitor(spark, sf_dir, duck, tmp_path):
    stream = SearchFailureStream(spark, str(tmp_path / "search"))
    stream.run(os.path.join(sf_dir, "search_events.parquet"))
    stream.run(os.path.join(sf_dir, "search_events.parquet"))
    assert_same_rows(stream.result(), duck, streaming_sql.STREAM_SEARCH_FAILURE_BY_DAY_SQL, key=["search_date"])


def test_rec_click_through_monitor(spark, sf_dir, duck, tmp_path):
    stream = RecClickThroughStream(spark, str(tmp_path / "rec"))
    stream.run(os.path.join(sf_dir, "rec_events.parquet"))
    assert_same_rows(
        stream.result(), duck, streaming_sql.STREAM_REC_CTR_BY_ALGORITHM_SQL,
        key=["recommendation_date", "algorithm_version"],
    )


def test_interrupted_versions_are_not_read(spark, tmp_path):
    root = str(tmp_path / "daily")
    done = write_version(spark.range(3), root, 0)
    half = write_version(spark.range(100, 105), root, 1)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert done != half
    assert {row[0] for row in read_all_committed(spark, root, "id long").collect()} == {0, 1, 2}


def test_a_batch_that_stopped_halfway_is_finished_from_its_stored_rows(spark, sf_dir, duck, tmp_path):
    batch = spark.read.parquet(os.path.join(sf_dir, "watch_sessions.parquet"))
    stream = WatchStream(spark, str(tmp_path / "out"))
    stream.store_new_sessions(batch, 0)  # and then the run stopped
    stream.process_batch(batch, 0)
    stream.process_batch(batch, 1)
    assert_same_rows(stream.stored_sessions(), duck, streaming_sql.STREAM_WATCH_INGEST_SQL, key=["session_id"])
    assert_same_rows(stream.user_state(), duck, streaming_sql.STREAM_USER_ENGAGEMENT_STATE_SQL, key=["user_id"])


def test_sessions_are_stored_in_few_folders(watch_run):
    """Days as folders would cost a file per day and writer, whatever the number of sessions."""
    folders = [name for _, names, _ in os.walk(watch_run.sessions_dir) for name in names if name.startswith("watch_")]
    months = watch_run.stored_sessions().selectExpr("count(distinct trunc(watch_date, 'month'))").first()[0]
    assert 0 < len(folders) <= 3 * (months + 1)


def test_monitors_store_only_what_they_count(spark, sf_dir, tmp_path):
    stream = SearchFailureStream(spark, str(tmp_path / "search"))
    stream.run(os.path.join(sf_dir, "search_events.parquet"))
    assert spark.read.parquet(stream.rows_dir).drop("version", "attempt").columns == ["search_id", "search_date", "failed"]
