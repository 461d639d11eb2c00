"""Feed loads and line tools against DuckDB statements, plus the accounting invariant."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from tidewater.plans import feeds
from tidewater.streaming import feed_stream

CASES = [
    (feeds.feed_file_verdicts, feeds.FEED_FILE_VERDICTS_SQL),
    (feeds.insurance_feed_hourly_load, feeds.INSURANCE_FEED_HOURLY_LOAD_SQL),
    (feeds.feed_rejected_lines, feeds.FEED_REJECTED_LINES_SQL),
    (feeds.feed_batch_audit, feeds.FEED_BATCH_AUDIT_SQL),
    (feeds.feed_consumer_ready_hours, feeds.FEED_CONSUMER_READY_HOURS_SQL),
    (feeds.feed_accepted_archive, feeds.FEED_ACCEPTED_ARCHIVE_SQL),
    (feeds.feed_policy_records, feeds.FEED_POLICY_RECORDS_SQL),
    (feeds.feed_hourly_premium_totals, feeds.FEED_HOURLY_PREMIUM_TOTALS_SQL),
    (feeds.feed_duplicate_files, feeds.FEED_DUPLICATE_FILES_SQL),
    (feeds.feed_line_search, feeds.FEED_LINE_SEARCH_SQL),
    (feeds.feed_files_matching, feeds.FEED_FILES_MATCHING_SQL),
    (feeds.feed_file_wc, feeds.FEED_FILE_WC_SQL),
    (feeds.feed_hour_readiness, feeds.FEED_HOUR_READINESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_published_rejected_and_trailers_account_for_every_line(spark, odd_dir, scratch_dir):
    paths = feeds.load_feed_batch(spark.read.parquet(f"{odd_dir}/feed_lines.parquet"), scratch_dir)
    published = feeds.read_published(spark, paths).count()
    rejected = feeds.read_rejected(spark, paths).count()
    accepted_files = feeds.file_verdicts(spark.read.parquet(f"{odd_dir}/feed_lines.parquet")).where("accepted").count()
    _, total = duck(odd_dir, "SELECT count(*) FROM feed_lines")
    assert published + rejected + accepted_files == total[0][0]


def test_rerun_of_a_file_replaces_only_that_file(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    paths = feeds.load_feed_batch(lines, scratch_dir)
    before = feeds.read_published(spark, paths).count()
    one = feeds.file_verdicts(lines).where("accepted").select("src_file").first()[0]
    feeds.load_feed_batch(lines.where(lines.src_file == one), scratch_dir)
    assert feeds.read_published(spark, paths).count() == before


def test_trailer_that_leaves_itself_out(spark):
    # Made-up feed file: header, two records, trailer counting the lines before it.
    rows = [("insure_2024030107_000001.csv", i + 1, v, None) for i, v in enumerate(["h", "a", "b", "TRL|3"])]
    df = spark.createDataFrame(rows, "src_file string, line_no long, value string, landed_ts timestamp_ntz")
    assert not feeds.file_verdicts(df).first()["accepted"]
    assert feeds.file_verdicts(df, count_includes_trailer=False).first()["accepted"]


def _file(spark, hour: str, trailer: int):
    """A made-up feed file of one header, two records and a trailer with the given count."""
    rows = [(f"insure_{hour}_000001.csv", i + 1, v, None) for i, v in enumerate(["h", "a", "b", f"TRL|{trailer}"])]
    return spark.createDataFrame(rows, "src_file string, line_no long, value string, landed_ts timestamp_ntz")


@pytest.mark.parametrize("trailers", [(4, 9), (9, 4), (9, 4, 9)])
def test_a_file_sent_again_counts_as_last_sent(spark, scratch_dir, trailers):
    for trailer in trailers:
        paths = feeds.load_feed_batch(_file(spark, "2024030107", trailer), scratch_dir)
    accepted = trailers[-1] == 4
    assert feeds.read_published(spark, paths).count() == feeds.read_archive(spark, paths).count() == (3 if accepted else 0)
    assert feeds.read_rejected(spark, paths).count() == (0 if accepted else 4)
    ready = feeds.hour_readiness(spark, paths, ["2024030107"]).first()
    assert (ready["ready"], ready["accepted_files"], ready["rejected_files"]) == (accepted, int(accepted), int(not accepted))


def test_a_file_sent_again_without_lines_leaves_none(spark, scratch_dir):
    # Made-up delivery: nothing but a trailer that counts itself.
    empty = spark.createDataFrame(
        [("insure_2024030107_000001.csv", 1, "TRL|1", None)], "src_file string, line_no long, value string, landed_ts timestamp_ntz"
    )
    for delivery in (_file(spark, "2024030107", 4), empty):
        paths = feeds.load_feed_batch(delivery, scratch_dir)
    assert feeds.read_areas(spark, paths).isEmpty() and feeds.read_archive(spark, paths).isEmpty()
    assert feeds.read_audit(spark, paths).where("src_file is not null").first()["status"] == feeds.STATUS_LOADED


def test_a_load_that_stops_changes_nothing(spark, scratch_dir, monkeypatch):
    paths = feeds.load_feed_batch(_file(spark, "2024030107", 4), scratch_dir, load="first")

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as stopped:
        stopped.setattr(feeds, "commit_load", stop)
        with pytest.raises(RuntimeError):
            feeds.load_feed_batch(_file(spark, "2024030107", 9), scratch_dir, load="second")
    assert feeds.read_published(spark, paths).count() == 3 and feeds.read_rejected(spark, paths).isEmpty()
    feeds.load_feed_batch(_file(spark, "2024030107", 9), scratch_dir, load="second")
    feeds.load_feed_batch(_file(spark, "2024030107", 4), scratch_dir, load="first")  # committed before, so nothing happens
    assert feeds.read_published(spark, paths).isEmpty() and feeds.read_rejected(spark, paths).count() == 4


def test_verdicts_need_no_sort(spark, small_dir):
    plan = feeds.feed_file_verdicts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize("count", ["9223372036854775807", "9223372036854775808", "-4", "4x", " 4\t", ""])
def test_odd_trailer_counts(spark, count):
    rows = [("insure_2024030107_000001.csv", i + 1, v, None) for i, v in enumerate(["h|7", "a", "b", f"TRL|{count}"])]
    df = spark.createDataFrame(rows, "src_file string, line_no long, value string, landed_ts timestamp_ntz")
    want = {"9223372036854775807": 2**63 - 1, " 4\t": 4}.get(count)
    assert feeds.file_verdicts(df).first()["trailer_count"] == want


def test_hours_loaded_one_by_one_are_not_reported_as_missing(spark, scratch_dir):
    for hour in ("2024030107", "2024030108"):
        paths = feeds.load_feed_batch(_file(spark, hour, 4), scratch_dir)
    audit = feeds.read_audit(spark, paths).collect()
    assert len(audit) == 31 * 24
    assert sorted(r["datadt"] for r in audit if r["status"] == feeds.STATUS_LOADED) == ["2024030107", "2024030108"]
    written = spark.read.parquet(paths.audit)
    assert written.where(F.col("status") == feeds.STATUS_NO_DATA).count() == 31 * 24 - 1


def test_stream_of_many_small_files_lists_them_with_few_tasks_and_reads_them_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(200):  # made up for this test
        (landing / f"insure_2024030107_{n:06d}.csv").write_text(f"P{n}\nTRL|2\n")
    query = feed_stream.start_text_feed_stream(spark, str(landing), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(info.numTasks for stage in stages if (info := tracker.getStageInfo(stage))) < 100
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 400
    published = feeds.read_published(spark, feeds.feed_paths(f"{tmp_path}/out"))
    assert sorted(row["value"] for row in published.collect()) == sorted(f"P{n}" for n in range(200))


def test_a_load_that_expects_no_hours_reads_no_earlier_audit(spark, scratch_dir, monkeypatch):
    feeds.load_feed_batch(_file(spark, "2024030107", 4), scratch_dir, expected_hours=0)
    with monkeypatch.context() as unread:
        unread.setattr(feeds, "_audit_log", lambda *_: 1 / 0)
        paths = feeds.load_feed_batch(_file(spark, "2024030108", 9), scratch_dir, expected_hours=0)
    audit = feeds.read_audit(spark, paths).select("datadt", "status").collect()
    assert sorted(map(tuple, audit)) == [("2024030107", feeds.STATUS_LOADED), ("2024030108", feeds.STATUS_BAD_DATA)]
