"""Streaming hourly sales per city by business time.

Transactions arrive in creation order but carry a business time ``txn_ts`` that can
be up to 72 hours older. The stream keeps hourly windows open for that long with
an event-time watermark, counts a re-sent transaction once (deduplication on
``txn_id`` within the watermark), and emits changed window totals in update mode.

Each micro-batch's changed totals are appended to a log partitioned by batch id
(dynamic overwrite, so a replayed batch rewrites only its own partition); the
current totals are the latest logged value of each (city, window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.ranking import latest_per_key

#: Event-time lateness kept open: the 72 hours a row may arrive after its business
#: time, plus one hour because arrival is only ordered by creation hour.
DEFAULT_LATENESS = "73 hours"


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_time(ts_ntz: str) -> F.Column:
    """A zone-free event time for a local timestamp without zone.

    Watermarks need an instant; the local timestamp's calendar fields are read as
    UTC, so no session time zone (or daylight-saving gap) changes the windows.
    """
    t = F.col(ts_ntz)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.timestamp_seconds(secs)


def local_from_event(ev: F.Column) -> F.Column:
    """Back from an event-time instant to the local timestamp without zone."""
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=F.unix_timestamp(ev))


def hourly_city_totals(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming aggregate: per (city, hour of txn_ts), distinct transactions and their total."""
    timed = stream.withColumn("_ev", event_time("txn_ts"))
    unique = timed.withWatermark("_ev", lateness).dropDuplicates(["txn_id", "_ev"])
    return unique.groupBy("city", F.window("_ev", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").cast("decimal(20,2)").alias("total_amt")
    ).select(
        "city",
        local_from_event(F.col("w.start")).alias("window_start"),
        local_from_event(F.col("w.end")).alias("window_end"),
        "txns",
        "total_amt",
    )


def _log_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(out)
    )


def start_hourly_city_totals(
    spark: SparkSession,
    landing_dir: str,
    out: str,
    checkpoint_dir: str,
    schema: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files of transactions landed under ``landing_dir``."""
    stream = spark.readStream.schema(schema).parquet(landing_dir)
    writer = (
        hourly_city_totals(stream, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _log_batch(df, bid, out))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """Latest total of every (city, window) from the update log."""
    log = spark.read.parquet(out)
    latest = latest_per_key(log, ["city", "window_start"], ["batch_id"])
    return latest.select("city", "window_start", "window_end", "txns", "total_amt")
