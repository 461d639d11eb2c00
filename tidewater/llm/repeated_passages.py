"""Removing passages that occur more than once anywhere in the corpus, byte for byte.

A byte goes when a string of 200 bytes that covers it also starts at another place. Comparing all
strings of that length, or sorting them as suffixes, would cost many times the corpus, so equal
strings are found in two steps:

1. Every 200-byte string is represented by the smallest hash among its 100-byte parts. Equal strings
   have equal representatives, and neighbouring strings mostly share theirs, so a text falls into
   stretches of about 50 strings. A representative that occurs once in the corpus settles its whole
   stretch: nothing there repeats. Stretches that are equal as a whole are settled as well: all repeats.
2. What is left are stretches with a common representative but different text, at the edges of
   copied passages. Only their strings are compared one by one, by hash.

Each comparison is a shuffle by hash. A text yields many different hashes, so a text or passage that
fills a third of the corpus is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import merged, stored
from tidewater.sources.lake import read_table

LENGTH = 200
_PART = 100
#: Texts are hashed in pieces of so many bytes, so memory doesn't grow with the longest text.
_PIECE = 1 << 20
_PLACE = np.uint64(2 * _PIECE - 1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {}


def _powers(base: int, count: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64, from the zeroth."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 14), base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.cumprod(known)
    return known[:count]


def rolling_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes, from differences of one running sum."""
    count = len(text) - size + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(text)), out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 2**64), count)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def stretches(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Start, number of strings, representative and content hash of each stretch of a text."""
    parts = LENGTH - _PART + 1
    for piece in range(0, max(len(text) - LENGTH + 1, 0), _PIECE):
        here = text[piece : piece + _PIECE + LENGTH - 1]
        hashes = rolling_hashes(np.frombuffer(here, np.uint8), _PART)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        smallest, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while width * 2 <= parts:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        smallest = np.minimum(smallest[: len(smallest) - parts + width], smallest[parts - width :])
        starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        ends = np.append(starts[1:], len(smallest))
        values = hashes[smallest[starts] & _PLACE].view(np.int64)
        for start, end, value in zip(starts.tolist(), ends.tolist(), values.tolist(), strict=True):
            yield piece + start, end - start, value, xxhash.xxh3_64_intdigest(here[start : end + LENGTH - 1]) - 2**63


def distinct_stretches(text: bytes) -> Iterator[tuple[int, int, int, int, int, list[tuple[int, int]] | None]]:
    """Stretches as above, each text once, with its number of places in the text and their byte ranges.

    A text that repeats one line thousands of times so sends one row for it, not thousands. The
    ranges are null for a single place, which start and number of strings describe.
    """
    places: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for start, strings, part, content in stretches(text):
        places.setdefault((part, content), []).append((start, strings))
    for (part, content), found in places.items():
        ranges = None
        if len(found) > 1:
            ranges = merged([(start, start + strings + LENGTH - 1) for start, strings in found])
        yield *found[0], part, content, len(found), ranges


def _scan_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 6 + [pa.list_(pa.list_(pa.int64()))]
    names = ["key", "start", "strings", "part", "content", "here", "ranges"]
    for batch in batches:
        texts = zip(*batch.to_pydict().values(), strict=True)
        rows = [(key, *found) for key, text in texts for found in distinct_stretches(text)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)


def _scan_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the single strings of the stretches in question."""
    for batch in batches:
        columns = batch.to_pydict()
        hashes, parts, keys, starts, open_ones = [], [], [], [], []
        for key, text, edges in zip(columns["key"], columns["text"], columns["edges"], strict=True):
            for edge in edges:
                start, strings = edge["start"], edge["strings"]
                found = rolling_hashes(np.frombuffer(text, np.uint8, strings + LENGTH - 1, start), LENGTH)
                hashes.append(found.view(np.int64))
                parts.append(np.full(strings, edge["part"] & 0x7FFFFFFF, np.int32))
                keys.append(np.full(strings, key, np.int64))
                starts.append(np.arange(start, start + strings, dtype=np.int64))
                open_ones.append(np.full(strings, edge["open"], bool))
        if hashes:
            arrays = [pa.array(np.concatenate(column)) for column in (hashes, parts, keys, starts, open_ones)]
            yield pa.RecordBatch.from_arrays(arrays, ["string", "part", "key", "start", "open"])


def cut_ranges(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given byte ranges, and how many separate runs they make up."""
    kept, at, runs = [], 0, merged(ranges)
    for start, end in runs:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), len(runs)


def _scan_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = batch.to_pydict()
        kept, runs = [], []
        for text, ranges in zip(columns["text"], columns["ranges"], strict=True):
            rest, count = cut_ranges(text, [(r["start"], r["end"]) for r in ranges or ()])
            kept.append(rest)
            runs.append(count)
        sizes = pa.array([len(text) for text in columns["text"]], pa.int64())
        names = ["id", "n_bytes", "kept", "n_spans"]
        yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], names)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per document: id, ``n_bytes``, the ``kept`` bytes and ``n_spans``, the runs removed.

    Every place of a repeated passage is removed, the first as well. Null texts are empty. Rows are
    known by id and text together, so repeated ids do no harm, and fully equal rows count as copies.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("id", "text"))
    found = texts.select("key", "text").mapInArrow(
        _scan_stretches, "key long, start long, strings long, part long, content long, here long, ranges array<array<long>>"
    )
    same_part, same_content = Window.partitionBy("part"), Window.partitionBy("part", "content")
    repeated = (
        found.withColumn("lowest", F.min("content").over(same_part))
        .withColumn("differ", F.max("content").over(same_part) != F.col("lowest"))
        .withColumn("copies", F.sum("here").over(same_content))
        .where("copies > 1 or differ")
        .withColumn("first", F.min(F.struct("key", "start")).over(same_content) == F.struct("key", "start"))
    )
    repeated = stored(repeated.drop("lowest", "content", "here"), "repeated-stretches")
    place = F.array(F.array("start", F.col("start") + F.col("strings") + LENGTH - 1))
    whole = repeated.where("copies > 1").select("key", F.explode(F.coalesce("ranges", place)).alias("range"))
    whole = whole.select("key", F.col("range")[0].alias("start"), F.col("range")[1].alias("end"))
    # Of equal stretches one is enough to compare the others with.
    edges = (
        repeated.where("differ and first")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "strings", "part", (F.col("copies") == 1).alias("open"))).alias("edges"))
    )
    # Both joins take the same columns of the texts, so that Spark shuffles the texts once for both.
    strings = texts.join(edges, "key").mapInArrow(_scan_strings, "string long, part int, key long, start long, open boolean")
    again = (
        strings.withColumn("places", F.count(F.lit(1)).over(Window.partitionBy("string", "part")))
        .where("places > 1 and open")
        .select("key", "start", (F.col("start") + LENGTH).alias("end"))
    )
    ranges = whole.union(again).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    rows = texts.join(ranges, "key", "left").select("id", "text", "ranges")
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_scan_removals, f"id {id_type}, n_bytes long, kept binary, n_spans long").withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages of 200 bytes and more take from every document."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
