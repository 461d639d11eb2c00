"""Streaming feed load: validate and publish feed files as they land.

Landed files are read with Structured Streaming's file source; its checkpoint
records which files each micro-batch took, so a restart neither skips nor repeats
a file. Files land whole (by atomic rename, under unique names), so every file is
judged inside the micro-batch that brings it, with the same rules as the batch load.

Each micro-batch is one feed load, named after the checkpoint and the batch. A batch that
runs again writes the same folders if it had not been committed, and nothing if it had.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.feeds import load_feed_batch
from tidewater.sources.text_files import number_lines, split_starts, stream_lines

LANDED_SCHEMA = "src_file string, line_no bigint, value string, landed_ts timestamp_ntz"


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _stream_session(spark: SparkSession) -> SparkSession:
    """A session for one stream, set like ``spark``, that lists files with a few tasks for each core.

    Spark lists the files of every micro-batch, and after a restart those of the last one again. By
    default each file takes a task of its own, which costs far more than looking at the file.
    ``spark.streams`` lists the streams of its own session only, so these are reached by the
    query that starting them returns.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    most = min(int(session.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    session.conf.set(_LISTING_TASKS, str(most))
    return session


def _start(
    stream: DataFrame,
    numbered: bool,
    root: str,
    checkpoint_dir: str,
    processing_time: str | None,
) -> StreamingQuery:
    """Start publishing a stream of feed lines, which are still to be numbered unless ``numbered``."""
    stream_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex[:12]

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A load reads its lines several times; many small files are only opened once, and their lines counted once.
        batch.persist()
        starts = None if numbered else split_starts(batch).persist()
        try:
            lines = batch if numbered else number_lines(batch, restore_marks=True, starts=starts)
            load_feed_batch(lines, root, load=f"{stream_id}-{batch_id:012d}", expected_hours=0)
        finally:
            if starts is not None:
                starts.unpersist()
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the feed stream from Parquet files landed under ``landing_dir``.

    Each landed file holds one feed file's lines ``(src_file, line_no, value,
    landed_ts)``. The query processes what has landed and stops; with
    ``processing_time`` it keeps polling.
    """
    reader = _stream_session(spark).readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(reader.parquet(landing_dir), True, root, checkpoint_dir, processing_time)


def start_text_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the feed stream from the text files as the sender landed them.

    Published lines keep their exact text: only a line feed ends a line, and a byte-order mark at
    the start of a file stays part of its first line.
    """
    lines = stream_lines(_stream_session(spark), landing_dir, max_files_per_trigger)
    return _start(lines, False, root, checkpoint_dir, processing_time)
