"""Incremental loads with a stored high-water mark.

A named load keeps its progress in a state table: an append-only log with one
``pending`` row when a run fixes its bounds and one ``committed`` row after its data
is written. Each run writes its rows to its own folder in overwrite mode. A run
that stopped before its commit leaves a pending row; the next run reuses exactly
those bounds and rewrites that folder, so nothing is lost or doubled.

Modes:

- ``append``: rows with ``mark < check <= high``, ``high`` being the largest check
  value when the run starts. An empty run leaves the mark unchanged.
- ``lastmodified``: rows with ``mark <= check < cutoff``; the cutoff is passed in (it
  is fixed before the read) and becomes the next mark. Every version is kept, or
  the rows are merged into a snapshot by key (see ``merge_by_key``).

Deletes, NULL check values and rows committed late below the mark are not seen.
``run_catch_up`` picks up late rows: it rewinds the mark, merges what the source holds
above it into the rows loaded so far, and tells which rows the earlier runs had passed over.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tidewater.operators.ranking import latest_per_key
from tidewater.sources.database import Source
from tidewater.sources.lake import read_if_written

#: A run's rows are added to those of the runs before it, or take their place.
COMMITTED, REBASED = "committed", "rebased"
#: Marks rows that the appending runs had passed over.
CAUGHT_UP = "caught_up"

STATE_SCHEMA = StructType(
    [
        StructField("load", StringType()),
        StructField("run", LongType()),
        StructField("status", StringType()),
        StructField("low", StringType()),
        StructField("high", StringType()),
        StructField("rows", LongType()),
        StructField("path", StringType()),
        StructField("recorded_at", StringType()),
    ]
)


@dataclass
class RunPlan:
    load: str
    run: int
    low: str | None
    high: str | None
    path: str
    resumed: bool


class StateTable:
    """Append-only progress log of named loads, stored as JSON lines under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def entries(self, load: str) -> list:
        strict = self.spark.read.schema(STATE_SCHEMA).option("mode", "FAILFAST")
        df = read_if_written(lambda: strict.json(self.root))
        if df is None:
            return []
        # One load's log has one or two rows per run: small and bounded by runs.
        return sorted(df.where(F.col("load") == load).collect(), key=lambda entry: (entry["run"], entry["status"]))

    def record(self, load: str, run: int, status: str, low, high, rows: int | None, path: str) -> None:
        row = (load, run, status, low, high, rows, path, dt.datetime.now().isoformat(timespec="seconds"))
        # Literals, since rows handed over from Python would start a Python worker for every entry.
        entry = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, STATE_SCHEMA, strict=True)]
        self.spark.range(0, 1, 1, 1).select(*entry).write.mode("append").json(self.root)

    def committed_mark(self, load: str, initial) -> str | None:
        return _mark(self.entries(load), initial)


def _mark(entries: list, initial) -> str | None:
    mark = None if initial is None else str(initial)
    for e in entries:
        if e["status"] in (COMMITTED, REBASED) and e["high"] is not None:
            mark = e["high"]
    return mark


def _pending(entries: list) -> tuple | None:
    by_run: dict[int, set] = {}
    rows = {}
    for e in entries:
        by_run.setdefault(e["run"], set()).add(e["status"])
        rows[(e["run"], e["status"])] = e
    for run in sorted(by_run, reverse=True):
        if not by_run[run] & {COMMITTED, REBASED}:
            return rows[(run, "pending")]
        break
    return None


def plan_run(state: StateTable, load: str, target: str, initial, compute_high) -> RunPlan:
    """Fix the bounds of the next run, or reuse the bounds of a run that did not commit."""
    entries = state.entries(load)
    pending = _pending(entries)
    if pending is not None:
        return RunPlan(load, pending["run"], pending["low"], pending["high"], pending["path"], True)
    run = max([e["run"] for e in entries], default=0) + 1
    low = _mark(entries, initial)
    high = compute_high(low)
    path = f"{target}/run={run:06d}"
    state.record(load, run, "pending", low, None if high is None else str(high), None, path)
    return RunPlan(load, run, low, None if high is None else str(high), path, False)


def commit_run(state: StateTable, plan: RunPlan, rows: int, advance: bool | None = None, status: str = COMMITTED) -> None:
    """Record the run as committed. The mark moves to the run's high bound when
    ``advance`` (by default: when the run found rows)."""
    move = rows > 0 if advance is None else advance
    state.record(plan.load, plan.run, status, plan.low, plan.high if move else plan.low, rows, plan.path)


def _above(source: Source, check: str, low, is_time: bool, day_column: str | None) -> str:
    """The condition ``check > low``, which on a time also names the days that can meet it."""
    if not is_time:
        return f"{check} > {low}"
    days = f" AND {day_column} >= DATE '{dt.datetime.fromisoformat(str(low)).date()}'" if day_column else ""
    return f"{check} > {source.timestamp_literal(low)}{days}"


def append_rows(
    source: Source, relation: str, check: str, low, high, is_time: bool = False, day_column: str | None = None
) -> DataFrame:
    """Source rows with ``low < check <= high`` (``low`` NULL means no lower bound), without the ``day_column``."""
    cond = [f"{check} <= {source.timestamp_literal(high) if is_time else high}"]
    if low is not None:
        cond.append(_above(source, check, low, is_time, day_column))
    rows = source.read(relation, [" AND ".join(cond)])
    return rows.drop(day_column) if day_column else rows


def lastmodified_rows(source: Source, relation: str, check: str, low, cutoff) -> DataFrame:
    """Source rows with ``low <= check < cutoff`` (timestamps compared as literals)."""
    cond = [f"{check} < {source.timestamp_literal(cutoff)}"]
    if low is not None:
        cond.append(f"{check} >= {source.timestamp_literal(low)}")
    return source.read(relation, [" AND ".join(cond)])


def run_append_load(
    spark: SparkSession,
    source: Source,
    relation: str,
    check: str,
    load: str,
    state_root: str,
    target: str,
    initial=None,
    day_column: str | None = None,
) -> RunPlan:
    """One run of an append load on an integer or timestamp check column; returns the run's plan.

    ``initial`` is the mark before the first run; without it the first run takes every row
    that has a check value. ``day_column`` names a source column that holds the day of a timestamp
    check column and isn't loaded itself. Where the source is partitioned by it, a run reads
    the days from the mark's on, not the whole source.
    """
    state = StateTable(spark, state_root)
    highest, is_time = _highest(source, relation, check)
    value = dt.datetime.fromisoformat if is_time else int

    def high(low):
        if low is None:
            return highest.first()[0]
        newer = f"{relation} WHERE {_above(source, check, low, is_time, day_column)}"
        return _highest(source, newer, check)[0].first()[0] or low

    plan = plan_run(state, load, target, initial, high)
    if plan.high is None or (plan.low is not None and value(plan.high) <= value(plan.low)):
        commit_run(state, plan, 0)
        return plan
    rows = append_rows(source, relation, check, plan.low, plan.high, is_time, day_column)
    commit_run(state, plan, _write_run(rows, plan))
    return plan


def _highest(source: Source, relation: str, check: str) -> tuple[DataFrame, bool]:
    """The greatest check value as text, and whether it is a time."""
    highest = source.small_query(f"SELECT MAX({check}) AS hi FROM {relation}")
    kind = highest.schema[0].dataType
    is_time = isinstance(kind, (TimestampType, TimestampNTZType))
    if not is_time and not isinstance(kind, IntegralType):
        raise ValueError(f"an append load needs an integer or timestamp check column; {check} is {kind.simpleString()}")
    return highest.select(F.col("hi").cast("string")), is_time


def _write_run(rows: DataFrame, plan: RunPlan, mode: str = "overwrite") -> int:
    """Write a run's rows to its own folder and return their number, counted on the way."""
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(plan.path)
    return counted.get["rows"]


def run_catch_up(
    spark: SparkSession,
    source: Source,
    relation: str,
    check: str,
    keys: list[str],
    load: str,
    state_root: str,
    target: str,
    rewind_to=None,
) -> RunPlan:
    """Rewind an append load's mark and merge the source rows above it into those loaded so far.

    ``rewind_to`` is the mark to go back to; without it the whole source is merged. The result has
    one row per key, the source's row replacing the loaded one, and is written as the load's new
    base: earlier runs stay on disk but no longer count, and later runs append to it. ``caught_up``
    is true for keys that no appending run had loaded. A catch-up that stopped is done again as a
    whole.
    """
    state = StateTable(spark, state_root)
    highest, is_time = _highest(source, relation, check)
    plan = plan_run(state, load, target, None, lambda low: highest.first()[0])
    if plan.high is None:
        commit_run(state, plan, 0)
        return plan
    found = append_rows(source, relation, check, rewind_to, plan.high, is_time)
    loaded = read_committed(spark, state_root, load, found.schema, with_caught_up=True)
    row, key_columns = F.struct(*[F.col(c) for c in found.columns]).alias("row"), [F.col(key).alias(f"_{key}") for key in keys]
    new = found.select(*key_columns, row, F.lit(True).alias("from_source"), F.lit(True).alias(CAUGHT_UP))
    old = loaded.select(*key_columns, row, F.lit(False).alias("from_source"), CAUGHT_UP)
    # The whole source replaces nearly all loaded rows, so these are merged without their values.
    both = new.unionByName(old.withColumn("row", F.lit(None)) if rewind_to is None else old)
    gone = Observation()
    merged = _one_per_key(both, keys).observe(gone, F.count_if(F.col("row").isNull()).alias("keys"))
    rows = _write_run(merged.where("row is not null").select("row.*", CAUGHT_UP), plan)
    if gone.get["keys"]:
        # The source has lost some rows; those loaded before stay.
        written = spark.read.schema(found.schema).parquet(plan.path).select(*keys)
        kept = old.join(written, [F.col(f"_{key}").eqNullSafe(F.col(key)) for key in keys], "left_anti")
        rows += _write_run(_one_per_key(kept, keys).select("row.*", CAUGHT_UP), plan, mode="append")
    commit_run(state, plan, rows, advance=True, status=REBASED)
    return plan


def _one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the source's row if there is one. A key is caught up unless some loaded row of it isn't."""
    return rows.groupBy(*[f"_{key}" for key in keys]).agg(
        F.max_by("row", "from_source").alias("row"), F.min(CAUGHT_UP).alias(CAUGHT_UP)
    )


def not_before_mark(cutoff, load: str):
    """The high bound of a last-modified run: the cutoff, unless it lies before the mark.

    An older cutoff would move the mark back, and the next run would load rows again.
    """

    def high(low):
        if low is not None and dt.datetime.fromisoformat(str(cutoff)) < dt.datetime.fromisoformat(str(low)):
            raise ValueError(f"the cutoff {cutoff} lies before the mark {low} of load {load}")
        return cutoff

    return high


def run_lastmodified_load(
    spark: SparkSession,
    source: Source,
    relation: str,
    check: str,
    load: str,
    state_root: str,
    target: str,
    cutoff,
    initial=None,
) -> RunPlan:
    """One run of a last-modified load: rows in ``[mark, cutoff)``, every version kept."""
    state = StateTable(spark, state_root)
    plan = plan_run(state, load, target, initial, not_before_mark(cutoff, load))
    rows = lastmodified_rows(source, relation, check, plan.low, plan.high)
    commit_run(state, plan, _write_run(rows, plan), advance=True)
    return plan


def read_committed(
    spark: SparkSession, state_root: str, load: str, schema: StructType, with_caught_up: bool = False
) -> DataFrame:
    """The rows of every committed run of a load since its last catch-up, as one dataset.

    Folders of runs that have not committed are never read. ``with_caught_up`` adds the mark of
    rows that the appending runs had passed over.
    """
    columns = StructType([*schema, StructField(CAUGHT_UP, BooleanType())]) if with_caught_up else schema
    done = [e for e in StateTable(spark, state_root).entries(load) if e["status"] in (COMMITTED, REBASED)]
    base = max([e["run"] for e in done if e["status"] == REBASED], default=0)
    paths = [e["path"] for e in done if e["rows"] and e["run"] >= base]
    rows = spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)
    return rows.withColumn(CAUGHT_UP, F.coalesce(CAUGHT_UP, F.lit(False))) if with_caught_up else rows


def merge_by_key(base: DataFrame, delta: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert ``delta`` into ``base``: per key, the delta row with the greatest ``order``
    replaces the whole base row; keys without delta rows keep their base row.

    One aggregation with ``max_by`` over the union, the delta ranked above the base;
    it reduces each key on the map side, so a key with many versions stays cheap.
    """
    cols = base.columns
    extra = [c for c in order if c not in cols]
    b = base.select(
        *cols, *[F.lit(None).cast(delta.schema[c].dataType).alias(c) for c in extra], F.lit(0).alias("_from_delta")
    )
    d = delta.select(*cols, *extra, F.lit(1).alias("_from_delta"))
    merged = latest_per_key(b.unionByName(d), keys, ["_from_delta", *order])
    return merged.select(*cols)
