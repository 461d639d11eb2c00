"""Insurance feed loads: trailer checks, quarantine, hourly publishing, audit, archive.

A landed feed file is a set of lines ``(src_file, line_no, value, landed_ts)``. Its
last line is a trailer ``TRL|<n>`` where ``n`` counts every line of the file,
trailer included. A file is accepted when the trailer count exists and equals the
file's line count; otherwise all of its lines go to a reject area and none is
published. The batch hour ``datadt`` (yyyyMMddHH) comes from the file name.

Everything per file is an aggregation by ``src_file``, so a file's lines may sit in
any number of partitions. The verdict table has one row per file and is the only
thing joined back to the lines.

Each load writes its lines, its archive and its audit rows under folders of its own.
One entry in a manifest then makes them count, all together. A file is read from its
latest load only, so whatever an earlier delivery left on disk, even where the new one
has no lines at all, is out of sight.

Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType

from tidewater.functions.text import batch_hour_key, split_all, strip_controls
from tidewater.operators import text_lines
from tidewater.session import new_run_dir
from tidewater.sinks.layout import commit_load, committed_loads, new_load_id, read_partitioned, write_hourly_partitions
from tidewater.sources.lake import read_if_written, read_table

#: File names carry the batch hour as 10 digits after this prefix.
FILE_HOUR_PATTERN = r"insure_([0-9]{10})"
TRAILER_SEP = "|"
TRAILER_PREFIX = "TRL|"

# Audit outcome codes of a feed batch.
STATUS_LOADED = 0
STATUS_BAD_DATA = 2
STATUS_NO_DATA = 4

#: Body fields of a policy record, in file order.
POLICY_FIELDS = [
    "policy_id", "member_id", "business_date", "region", "plan_name", "network_name", "network_url", "coverage",
    "dental_only", "premium",
]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def batch_hour(src_file) -> F.Column:
    return F.regexp_extract(src_file, FILE_HOUR_PATTERN, 1)


def file_verdicts(lines: DataFrame, count_includes_trailer: bool = True) -> DataFrame:
    """One row per file: line count, trailer count, acceptance and reason, batch hour.

    The trailer counts every line of its file, itself included; senders whose
    trailer leaves itself out are checked with ``count_includes_trailer=False``.
    """
    raw = strip_controls(F.split_part(F.col("value"), F.lit(TRAILER_SEP), F.lit(2)))
    count = F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("bigint"))
    # Line number and count in one number: the greatest holds the last line's count. Aggregating
    # numbers only, Spark needs no sort of the lines. A count is stored one higher, 0 standing for none.
    shift = F.lit(Decimal(10**19))
    with_count = (F.col("line_no").cast("decimal(18,0)") * shift + F.coalesce(count.cast("decimal(19,0)") + 1, F.lit(0))).cast("decimal(38,0)")
    per_file = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(with_count).alias("_last"),
        F.max("line_no").alias("last_line_no"),
        F.min("landed_ts").alias("landed_ts"),
    )
    stored_count = (F.col("_last") % shift).cast("decimal(20,0)")
    return (
        per_file.withColumn("trailer_count", F.when(stored_count > 0, (stored_count - 1).cast("bigint")))
        .withColumn(
            "accepted",
            F.coalesce(
                F.col("trailer_count") == (F.col("n_lines") - (0 if count_includes_trailer else 1)), F.lit(False)
            ),
        )
        .withColumn(
            "reason",
            F.when(F.col("accepted"), F.lit("ok"))
            .when(F.col("trailer_count").isNull(), F.lit("no_count"))
            .otherwise(F.lit("count_mismatch")),
        )
        .withColumn("datadt", batch_hour(F.col("src_file")))
        .drop("_last")
    )


def feed_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailer count against line count for every landed feed file."""
    return file_verdicts(_feed(spark, data_dir)).select(
        "src_file", "datadt", "n_lines", "trailer_count", "accepted", "reason"
    )


_VERDICTS = r"""
WITH f AS (SELECT src_file, count(*) AS n_lines, arg_max(value, line_no) AS last, max(line_no) AS last_line_no
           FROM feed_lines GROUP BY src_file),
t AS (SELECT *, regexp_replace(split_part(last, '|', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tc FROM f),
v AS (SELECT src_file, regexp_extract(src_file, 'insure_([0-9]{10})', 1) AS datadt, n_lines, last_line_no,
             CASE WHEN regexp_full_match(tc, '[0-9]+') THEN TRY_CAST(tc AS BIGINT) END AS trailer_count FROM t),
verdicts AS (SELECT *, coalesce(trailer_count = n_lines, false) AS accepted,
                    CASE WHEN coalesce(trailer_count = n_lines, false) THEN 'ok'
                         WHEN trailer_count IS NULL THEN 'no_count' ELSE 'count_mismatch' END AS reason FROM v)"""

FEED_FILE_VERDICTS_SQL = f"{_VERDICTS} SELECT src_file, datadt, n_lines, trailer_count, accepted, reason FROM verdicts"


def join_verdicts(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines with their file's batch hour, acceptance and last line number."""
    v = verdicts.select("src_file", "datadt", "accepted", "last_line_no")
    return lines.join(v, "src_file", "inner")


def audit_rows(
    verdicts: DataFrame, first_hour: str = "2024030100", hours: int = 31 * 24, audited: DataFrame | None = None
) -> DataFrame:
    """One outcome row per landed file, plus one row per expected hour without a file.

    Hours that earlier loads reported, in the ``datadt`` column of ``audited``, are not reported again.
    """
    spark = verdicts.sparkSession
    files = verdicts.select(
        "datadt",
        "src_file",
        F.when(F.col("accepted"), F.lit(STATUS_LOADED)).otherwise(F.lit(STATUS_BAD_DATA)).alias("status"),
        F.col("n_lines").alias("lines_in"),
        F.when(F.col("accepted"), F.col("n_lines") - 1).otherwise(F.lit(0)).cast("bigint").alias("rows_published"),
    )
    # Local hours without a zone: no daylight-saving gap or repeat in the sequence.
    start = F.to_timestamp_ntz(F.lit(first_hour), F.lit("yyyyMMddHH"))
    expected = spark.range(hours).select(
        batch_hour_key(start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("datadt")
    )
    reported = verdicts.select("datadt") if audited is None else verdicts.select("datadt").union(audited.select("datadt"))
    missing = expected.join(reported, "datadt", "left_anti").select(
        "datadt",
        F.lit(None).cast("string").alias("src_file"),
        F.lit(STATUS_NO_DATA).alias("status"),
        F.lit(0).cast("bigint").alias("lines_in"),
        F.lit(0).cast("bigint").alias("rows_published"),
    )
    outcomes = files.unionByName(missing).withColumn("status", F.col("status").cast("int"))
    return outcomes.withColumn("recorded_at", F.current_timestamp())


@dataclass
class FeedLoadPaths:
    root: str
    lines: str
    audit: str
    archive: str


def feed_paths(root: str) -> FeedLoadPaths:
    return FeedLoadPaths(root, f"{root}/lines", f"{root}/audit", f"{root}/archive")


PUBLISHED, REJECTED = "published", "rejected"

AUDIT_SCHEMA = (
    "datadt string, src_file string, status int, lines_in bigint, rows_published bigint, recorded_at timestamp, load string"
)

LINES_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("area", StringType()),
        StructField("datadt", StringType()),
        StructField("load", StringType()),
    ]
)


def archive_lines(published: DataFrame, path: str) -> None:
    """Archive published lines as gzip text, one object per load and file, each line ``<line_no>\\t<value>``.

    The line number leads every archived line, so the value's bytes (a byte-order
    mark included) are stored unchanged and never sit at the start of the object.
    """
    (
        published.repartition("src_file")
        .sortWithinPartitions("src_file", "line_no")
        .select("load", "src_file", F.concat(F.col("line_no").cast("string"), F.lit("\t"), F.col("value")).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .partitionBy("load", "src_file")
        .text(path)
    )


def load_feed_batch(lines: DataFrame, root: str, load: str | None = None, expected_hours: int = 31 * 24) -> FeedLoadPaths:
    """Validate, quarantine, publish, archive and audit one batch of landed feed files.

    Lines go under ``area=<published or rejected>/datadt=<hour>/load=<load>``. The manifest entry is
    written last, so a load that stops earlier changes nothing for readers. A caller that may
    repeat a load names it: run again before its entry it writes the same folders, and after it
    does nothing.
    """
    spark, paths = lines.sparkSession, feed_paths(root)
    load = load or new_load_id()
    if not committed_loads(spark, root).where(F.col("load") == load).isEmpty():
        return paths
    # One row per file, written so that the lines are scanned once more only, for their areas.
    kept = new_run_dir(spark, "feed-verdicts")
    file_verdicts(lines).write.parquet(kept)
    verdicts = spark.read.parquet(kept)
    area = F.when(F.col("accepted"), F.lit(PUBLISHED)).otherwise(F.lit(REJECTED))
    sorted_out = (
        join_verdicts(lines, verdicts)
        .where(~F.col("accepted") | (F.col("line_no") < F.col("last_line_no")))
        .select("src_file", "line_no", "value", area.alias("area"), "datadt", F.lit(load).alias("load"))
    )
    write_hourly_partitions(sorted_out, paths.lines, ["area", "datadt", "load"])
    written = read_partitioned(spark, paths.lines, LINES_SCHEMA).where(F.col("load") == load)
    archive_lines(written.where(F.col("area") == PUBLISHED), paths.archive)
    # Earlier loads only tell which of the expected hours were reported.
    audited = _audit_log(spark, paths) if expected_hours else None
    outcomes = audit_rows(verdicts, hours=expected_hours, audited=audited).withColumn("load", F.lit(load))
    outcomes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(paths.audit)
    commit_load(spark, root, load)
    return paths


def _audit_log(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame | None:
    """The audit rows of all committed loads, with the time of the commit."""
    log = read_if_written(lambda: spark.read.schema(AUDIT_SCHEMA).parquet(paths.audit))
    return log and log.join(committed_loads(spark, paths.root), "load")


def _latest_outcomes(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame:
    """The latest outcome of every file and hour, with the load that brought it."""
    log = _audit_log(spark, paths)
    if log is None:
        raise FileNotFoundError(f"no feed load was written under {paths.root}")
    outcome = F.struct("status", "lines_in", "rows_published", "load")
    latest = log.groupBy("datadt", "src_file").agg(F.max_by(outcome, "committed").alias("outcome"))
    return latest.select("datadt", "src_file", "outcome.*")


def read_audit(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame:
    """The current outcome of every file, and every expected hour that still has none.

    The audit table keeps the outcomes of all loads. A file that was sent again counts with its
    latest load, and an hour without data drops out once a file for it has landed.
    """
    latest = _latest_outcomes(spark, paths).drop("load")
    files = latest.where(F.col("status") != STATUS_NO_DATA)
    return files.unionByName(latest.where(F.col("status") == STATUS_NO_DATA).join(files, "datadt", "left_anti"))


def _of_latest_loads(lines: DataFrame, paths: FeedLoadPaths) -> DataFrame:
    """Lines that their file's latest load wrote."""
    files = _latest_outcomes(lines.sparkSession, paths).where("src_file is not null").select("src_file", "load")
    return lines.join(files, ["src_file", "load"], "left_semi")


def read_areas(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame:
    """Published and rejected lines together, told apart by ``area``; no file is in both."""
    lines = read_partitioned(spark, paths.lines, LINES_SCHEMA)
    return _of_latest_loads(lines, paths).select("area", "datadt", "src_file", "line_no", "value")


def read_published(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame:
    """Published lines of all files that are accepted as last sent."""
    return read_areas(spark, paths).where(F.col("area") == PUBLISHED).drop("area")


def read_rejected(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame:
    """Every line of all files that are rejected as last sent."""
    return read_areas(spark, paths).where(F.col("area") == REJECTED).drop("area", "datadt")


def read_archive(spark: SparkSession, paths: FeedLoadPaths) -> DataFrame:
    """Archived lines of all files that are accepted as last sent."""
    lines = spark.read.option("lineSep", "\n").schema("value string, load string, src_file string").text(paths.archive)
    return _of_latest_loads(lines, paths).select(
        "src_file",
        F.substring_index("value", "\t", 1).cast("bigint").alias("line_no"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("value"),
    )


def insurance_feed_hourly_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The hourly feed load over all landed files; returns the published rows."""
    paths = load_feed_batch(_feed(spark, data_dir), root or new_run_dir(spark, "insurance_feed"))
    return read_published(spark, paths)


PUBLISHED_SQL = f"""{_VERDICTS}
SELECT v.datadt, l.src_file, l.line_no, l.value FROM feed_lines l JOIN verdicts v USING (src_file)
WHERE v.accepted AND l.line_no < v.last_line_no"""

INSURANCE_FEED_HOURLY_LOAD_SQL = PUBLISHED_SQL


def feed_rejected_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every line of every feed file whose trailer check fails, from the reject area."""
    paths = load_feed_batch(_feed(spark, data_dir), root or new_run_dir(spark, "insurance_feed"))
    return read_rejected(spark, paths)


FEED_REJECTED_LINES_SQL = f"""{_VERDICTS}
SELECT l.src_file, l.line_no, l.value FROM feed_lines l JOIN verdicts v USING (src_file) WHERE NOT v.accepted"""


def feed_batch_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Audit table after a feed load: one outcome per file and one per expected hour without files."""
    paths = load_feed_batch(_feed(spark, data_dir), root or new_run_dir(spark, "insurance_feed"))
    return read_audit(spark, paths)


FEED_BATCH_AUDIT_SQL = f"""{_VERDICTS}
SELECT datadt, src_file, CAST(CASE WHEN accepted THEN 0 ELSE 2 END AS INTEGER) AS status, n_lines AS lines_in,
       CASE WHEN accepted THEN n_lines - 1 ELSE 0 END AS rows_published FROM verdicts
UNION ALL
SELECT h.datadt, NULL, 4, 0, 0 FROM (
  SELECT strftime(TIMESTAMP '2024-03-01 00:00:00' + INTERVAL (i) HOUR, '%Y%m%d%H') AS datadt FROM range(744) t(i)) h
WHERE h.datadt NOT IN (SELECT datadt FROM verdicts)"""


def march_2024_hours() -> list[str]:
    start = dt.datetime(2024, 3, 1)
    return [(start + dt.timedelta(hours=i)).strftime("%Y%m%d%H") for i in range(31 * 24)]


def ready_rows(spark: SparkSession, paths: FeedLoadPaths, hours: list[str] | None = None) -> DataFrame:
    """Published rows of the requested hours; only files whose load succeeded have any."""
    rows = read_published(spark, paths)
    return rows if hours is None else rows.where(F.col("datadt").isin(hours))


def feed_consumer_ready_hours(
    spark: SparkSession, data_dir: str, hours: list[str] | None = None, root: str | None = None
) -> DataFrame:
    """A consumer's view: published rows only for requested hours whose load succeeded."""
    paths = load_feed_batch(_feed(spark, data_dir), root or new_run_dir(spark, "insurance_feed"))
    return ready_rows(spark, paths, march_2024_hours() if hours is None else hours)


FEED_CONSUMER_READY_HOURS_SQL = f"""{_VERDICTS}
SELECT v.datadt, l.src_file, l.line_no, l.value FROM feed_lines l JOIN verdicts v USING (src_file)
WHERE v.accepted AND l.line_no < v.last_line_no AND v.datadt BETWEEN '2024030100' AND '2024033123'"""


def feed_accepted_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The archived lines of accepted files, read back from the gzip archive."""
    paths = load_feed_batch(_feed(spark, data_dir), root or new_run_dir(spark, "insurance_feed"))
    return read_archive(spark, paths)


FEED_ACCEPTED_ARCHIVE_SQL = f"""{_VERDICTS}
SELECT l.src_file, l.line_no, l.value FROM feed_lines l JOIN verdicts v USING (src_file)
WHERE v.accepted AND l.line_no < v.last_line_no"""


# --- policy records -----------------------------------------------------------------------

POLICY_LINE_FIELDS = [StructField("datadt", StringType()), StructField("src_file", StringType()), StructField("line_no", LongType())]
POLICY_SCHEMA = StructType(
    [
        StructField("policy_id", StringType()),
        StructField("member_id", LongType()),
        StructField("business_date", DateType()),
        StructField("region", StringType()),
        StructField("plan_name", StringType()),
        StructField("network_name", StringType()),
        StructField("network_url", StringType()),
        StructField("coverage", StringType()),
        StructField("dental_only", BooleanType()),
        StructField("premium", DecimalType(10, 2)),
    ]
)


def parse_policies(published: DataFrame) -> DataFrame:
    """Typed policy records from published body lines, with a ``reject`` flag.

    A record needs exactly 10 fields, an integer member id, a yyyy-MM-dd date,
    dental_only 'Yes' or 'No' and a premium with at most 2 decimals.
    """
    parts = split_all(F.col("value"), ",")
    f = [F.get(parts, i) for i in range(len(POLICY_FIELDS))]
    member = F.when(f[1].rlike(r"^[0-9]{1,18}\z"), f[1].cast("bigint"))
    day = F.when(f[2].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(f[2], "yyyy-MM-dd"))
    dental = F.when(f[8] == "Yes", F.lit(True)).when(f[8] == "No", F.lit(False))
    premium = F.when(f[9].rlike(r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"), f[9].cast("decimal(10,2)"))
    ok = (F.size(parts) == len(POLICY_FIELDS)) & member.isNotNull() & day.isNotNull() & dental.isNotNull() & premium.isNotNull()
    return published.select(
        "datadt",
        "src_file",
        "line_no",
        f[0].alias("policy_id"),
        member.alias("member_id"),
        day.alias("business_date"),
        f[3].alias("region"),
        f[4].alias("plan_name"),
        f[5].alias("network_name"),
        f[6].alias("network_url"),
        f[7].alias("coverage"),
        dental.alias("dental_only"),
        premium.alias("premium"),
        (~F.coalesce(ok, F.lit(False))).alias("reject"),
    )


def feed_policy_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed policy records from the published feed rows (header lines left out).

    Lines that do not parse go to a rejects folder, and their number per file to another.
    """
    out = root or new_run_dir(spark, "insurance_feed")
    paths = load_feed_batch(_feed(spark, data_dir), out)
    body = read_published(spark, paths).where(F.col("line_no") > 1)
    # Lines are parsed once, into one folder for records and one for rejects.
    folder = f"{out}/policies/{new_load_id()}"
    parse_policies(body).write.partitionBy("reject").parquet(f"{folder}/lines")
    parsed = spark.read.schema(StructType([*POLICY_LINE_FIELDS, *POLICY_SCHEMA, StructField("reject", BooleanType())])).parquet(f"{folder}/lines")
    counts = parsed.where("reject").groupBy("datadt", "src_file").agg(F.count(F.lit(1)).alias("rejected_lines"))
    counts.write.parquet(f"{folder}/reject_counts")
    return parsed.where(~F.col("reject")).drop("reject")


FEED_POLICY_RECORDS_SQL = f"""{_VERDICTS},
pub AS (SELECT v.datadt, l.src_file, l.line_no, string_split(l.value, ',') AS f FROM feed_lines l JOIN verdicts v USING (src_file)
        WHERE v.accepted AND l.line_no < v.last_line_no AND l.line_no > 1)
SELECT datadt, src_file, line_no, f[1] AS policy_id, CAST(f[2] AS BIGINT) AS member_id, CAST(f[3] AS DATE) AS business_date,
       f[4] AS region, f[5] AS plan_name, f[6] AS network_name, f[7] AS network_url, f[8] AS coverage,
       f[9] = 'Yes' AS dental_only, CAST(f[10] AS DECIMAL(10,2)) AS premium
FROM pub
WHERE len(f) = 10 AND regexp_full_match(f[2], '[0-9]{{1,18}}') AND regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL AND f[9] IN ('Yes', 'No')
  AND regexp_full_match(f[10], '-?[0-9]{{1,8}}(\\.[0-9]{{1,2}})?')"""


def feed_hourly_premium_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per batch hour and region: policy records, total premium, dental-only records."""
    records = feed_policy_records(spark, data_dir, root)
    return records.groupBy("datadt", "region").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("premium").cast("decimal(20,2)").alias("total_premium"),
        F.count_if(F.col("dental_only")).alias("dental_only_records"),
    )


FEED_HOURLY_PREMIUM_TOTALS_SQL = f"""
SELECT datadt, region, count(*) AS records, CAST(sum(premium) AS DECIMAL(20,2)) AS total_premium,
       count(*) FILTER (WHERE dental_only) AS dental_only_records
FROM ({FEED_POLICY_RECORDS_SQL}) r GROUP BY datadt, region"""


# --- duplicate files ------------------------------------------------------------------------


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose body (lines after the header, before a ``TRL|`` last line) repeats the
    body of an earlier file (by landed_ts, then name).

    Each body is fingerprinted by its length and two order-sensitive sums of line
    hashes (aggregations by file, no file is gathered in one row). Files sharing a
    fingerprint are candidates; each candidate is then compared line by line with
    the earliest file of its group, so only exact copies are reported.
    """
    verdict = lines.groupBy("src_file").agg(
        F.max_by("value", "line_no").alias("_last"), F.max("line_no").alias("_last_no"), F.min("landed_ts").alias("landed_ts")
    )
    v = verdict.select(
        "src_file",
        F.when(F.col("_last").startswith(TRAILER_PREFIX), F.col("_last_no")).alias("_trailer_no"),
    )
    body = (
        lines.join(v, "src_file")
        .where((F.col("line_no") > 1) & (F.col("_trailer_no").isNull() | (F.col("line_no") < F.col("_trailer_no"))))
        .select("src_file", "landed_ts", (F.col("line_no") - 1).alias("idx"), "value")
    )
    mask = F.lit(0xFFFFFFFF)
    prints = body.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("body_lines"),
        F.sum(F.xxhash64(F.col("idx"), F.col("value")).bitwiseAND(mask)).alias("h1"),
        F.sum(F.xxhash64(F.lit("fp2"), F.col("idx"), F.col("value")).bitwiseAND(mask)).alias("h2"),
        F.min("landed_ts").alias("landed_ts"),
    )
    first = prints.groupBy("body_lines", "h1", "h2").agg(
        F.min(F.struct("landed_ts", "src_file")).alias("_first")
    )
    candidates = (
        prints.join(first, ["body_lines", "h1", "h2"])
        .select("src_file", F.col("_first.src_file").alias("first_src_file"), "body_lines")
        .where(F.col("src_file") != F.col("first_src_file"))
    )
    mine = body.select("src_file", "idx", "value").join(candidates, "src_file")
    firsts = candidates.select("first_src_file").distinct()
    theirs = body.select(F.col("src_file").alias("first_src_file"), "idx", F.col("value").alias("_first_value")).join(
        firsts, "first_src_file", "left_semi"
    )
    agree = (
        mine.join(theirs, ["first_src_file", "idx"], "inner")
        .where(F.col("value") == F.col("_first_value"))
        .groupBy("src_file", "first_src_file", "body_lines")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return agree.where(F.col("_same") == F.col("body_lines")).select("src_file", "first_src_file", "body_lines")


def feed_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed files that re-send the body of an earlier file under a new name."""
    return duplicate_files(_feed(spark, data_dir))


FEED_DUPLICATE_FILES_SQL = """
WITH last AS (SELECT src_file, max(line_no) AS last_no, arg_max(value, line_no) AS last_value, min(landed_ts) AS landed_ts
              FROM feed_lines GROUP BY src_file),
body AS (SELECT l.src_file, k.landed_ts, string_agg(l.value, chr(10) ORDER BY l.line_no) AS body, count(*) AS body_lines
         FROM feed_lines l JOIN last k USING (src_file)
         WHERE l.line_no > 1 AND NOT (l.line_no = k.last_no AND starts_with(k.last_value, 'TRL|'))
         GROUP BY l.src_file, k.landed_ts),
ranked AS (SELECT *, first_value(src_file) OVER (PARTITION BY body ORDER BY landed_ts, src_file) AS first_src_file FROM body)
SELECT src_file, first_src_file, body_lines FROM ranked WHERE src_file <> first_src_file"""


# --- line tools over the landed files -------------------------------------------------------


def feed_line_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "gold",
    ignore_case: bool = True,
    whole_word: bool = True,
    invert: bool = False,
) -> DataFrame:
    """Feed lines matching a regular expression, optionally ignoring case, whole words, inverted."""
    return text_lines.search_lines(_feed(spark, data_dir), pattern, ignore_case, whole_word, invert).select(
        "src_file", "line_no", "value"
    )


FEED_LINE_SEARCH_SQL = """
SELECT src_file, line_no, value FROM feed_lines WHERE regexp_matches(value, '(^|[^A-Za-z0-9_])(gold)($|[^A-Za-z0-9_])', 'i')"""


def feed_files_matching(spark: SparkSession, data_dir: str, pattern: str = "platinum") -> DataFrame:
    """Feed files containing a literal (any case), their matching-line count, and whether some line does not match."""
    return text_lines.files_matching(_feed(spark, data_dir), pattern, ignore_case=True, literal=True)


FEED_FILES_MATCHING_SQL = """
SELECT src_file, count(*) FILTER (WHERE contains(lower(value), 'platinum')) AS matching_lines,
       bool_or(NOT contains(lower(value), 'platinum')) AS has_nonmatching
FROM feed_lines GROUP BY src_file HAVING count(*) FILTER (WHERE contains(lower(value), 'platinum')) > 0"""


def feed_file_wc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words and bytes of every landed feed file."""
    return text_lines.word_counts(_feed(spark, data_dir))


FEED_FILE_WC_SQL = r"""
SELECT src_file, count(*) AS lines,
       CAST(sum(len(regexp_extract_all(value, '[^ \t\n\r\x0B\f]+'))) AS BIGINT) AS words,
       CAST(sum(octet_length(encode(value))) + count(*) AS BIGINT) AS bytes
FROM feed_lines GROUP BY src_file"""


def feed_last_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` lines of every landed feed file, where a trailer problem shows first."""
    return text_lines.last_lines(_feed(spark, data_dir), n).select("src_file", "line_no", "value")


FEED_LAST_LINES_SQL = """
SELECT src_file, line_no, value FROM feed_lines
QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY line_no DESC) <= 10"""


def hour_readiness(spark: SparkSession, paths: FeedLoadPaths, hours: list[str]) -> DataFrame:
    """Per requested batch hour: whether it is ready (a file was accepted) and its file counts.

    The whole yyyyMMddHH value is compared, never the hour of day alone.
    """
    per_hour = read_audit(spark, paths).groupBy("datadt").agg(
        F.count_if(F.col("status") == STATUS_LOADED).alias("accepted_files"),
        F.count_if(F.col("status") == STATUS_BAD_DATA).alias("rejected_files"),
    )
    wanted = spark.createDataFrame([(h,) for h in hours], "datadt string")
    # One row per requested hour on the small side of the join.
    joined = per_hour.join(F.broadcast(wanted), "datadt", "right")
    return joined.select(
        "datadt",
        (F.coalesce(F.col("accepted_files"), F.lit(0)) > 0).alias("ready"),
        F.coalesce(F.col("accepted_files"), F.lit(0)).cast("bigint").alias("accepted_files"),
        F.coalesce(F.col("rejected_files"), F.lit(0)).cast("bigint").alias("rejected_files"),
    )


def feed_hour_readiness(
    spark: SparkSession, data_dir: str, hours: list[str] | None = None, root: str | None = None
) -> DataFrame:
    """Freshness check for consumers: after a load, which requested hours are ready."""
    paths = load_feed_batch(_feed(spark, data_dir), root or new_run_dir(spark, "insurance_feed"))
    return hour_readiness(spark, paths, march_2024_hours() if hours is None else hours)


FEED_HOUR_READINESS_SQL = f"""{_VERDICTS},
h AS (SELECT strftime(TIMESTAMP '2024-03-01 00:00:00' + INTERVAL (i) HOUR, '%Y%m%d%H') AS datadt FROM range(744) t(i)),
c AS (SELECT datadt, count(*) FILTER (WHERE accepted) AS acc, count(*) FILTER (WHERE NOT accepted) AS rej
      FROM verdicts GROUP BY datadt)
SELECT h.datadt, coalesce(c.acc, 0) > 0 AS ready, coalesce(c.acc, 0) AS accepted_files, coalesce(c.rej, 0) AS rejected_files
FROM h LEFT JOIN c USING (datadt)"""
