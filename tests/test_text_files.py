"""Line numbers of raw text files survive files cut into many splits."""

from __future__ import annotations

import os

from tidewater.plans import feeds
from tidewater.sources.text_files import read_lines
from tidewater.streaming import feed_stream


def test_line_numbers_across_splits(spark, scratch_dir):
    # Made-up file contents: numbered lines of varying length, one blank, one with a CR.
    files = {}
    for k in range(3):
        lines = [f"file{k} line {i} " + "x" * (i % 37) for i in range(1, 400 + 50 * k)]
        lines[10] = ""
        lines[20] = "carriage\r"
        files[f"part{k}.txt"] = lines
        with open(os.path.join(scratch_dir, f"part{k}.txt"), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        df = read_lines(spark, scratch_dir)
        assert df.rdd.getNumPartitions() > 10
        got = {(r["src_file"], r["line_no"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): v for name, lines in files.items() for i, v in enumerate(lines)}
    assert got == want


def test_byte_order_marks_stay(spark, scratch_dir):
    # Made-up files: with a mark, without one, with one and no final line feed, and with two.
    texts = {"a": "\ufeffx\r\n\n y \n", "b": "x\ny\n", "c": "\ufeffx\ny", "d": "\ufeff\ufeffx\n"}
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    rows = read_lines(spark, scratch_dir, restore_marks=True).collect()
    for name, text in texts.items():
        lines = [r["value"] for r in sorted(rows, key=lambda r: r["line_no"]) if r["src_file"] == name]
        assert lines == text.removesuffix("\n").split("\n")


def test_a_micro_batch_has_its_lines_counted_once(spark, scratch_dir, monkeypatch):
    landing, leaves = f"{scratch_dir}/landing", []
    os.makedirs(landing)
    # A made-up feed file with a byte-order mark, a carriage return and a blank line.
    with open(f"{landing}/insure_2024030100.txt", "wb") as landed:
        landed.write("\ufeffa\r\n\n b \nTRL|4\n".encode())
    load = feed_stream.load_feed_batch

    def watched(lines, *args, **kwargs):
        paths = load(lines, *args, **kwargs)
        leaves.extend(lines.select("*")._jdf.queryExecution().withCachedData().collectLeaves().mkString("|||").split("|||"))
        return paths

    monkeypatch.setattr(feed_stream, "load_feed_batch", watched)
    feed_stream.start_text_feed_stream(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert sum("_first_line" in leaf.splitlines()[0] for leaf in leaves) == 1
    rows = feeds.read_published(spark, feeds.feed_paths(f"{scratch_dir}/out")).orderBy("line_no")
    assert [(row.line_no, row.value) for row in rows.collect()] == [(1, "\ufeffa\r"), (2, ""), (3, " b ")]
