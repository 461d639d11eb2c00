"""Removing benchmark passages from training documents.

Benchmark texts are cut into windows of consecutive normalised words. The windows go to every task
as a hash table, documents are scanned word by word, and a document window counts only when it
equals a benchmark window word for word. A large benchmark is taken in blocks of bounded size, one
scan per block, so that the table in memory never grows with the benchmark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tidewater.llm.tables import merged, stored
from tidewater.sources.lake import read_table

#: Characters of benchmark text whose windows are broadcast at once (about 20 bytes in memory each).
BLOCK_CHARS = 4_000_000

# A word is a run of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def window_table(items: list[tuple[str | None, bytes]], window: int) -> tuple[dict[bytes, set[str]], dict[bytes, int], list[int]]:
    """Benchmark windows with the items that they occur in, all their words, and the window sizes.

    An item with fewer words than a window is one window as it is; without words it has none. The
    windows of an item without an id count like any other, but name no item.
    """
    windows: dict[bytes, set[str]] = {}
    known: dict[bytes, int] = {}
    sizes: set[int] = set()
    for item, text in items:
        if words := normal_words(text):
            size = min(window, len(words))
            sizes.add(size)
            known.update(dict.fromkeys(words, 1))
            for start in range(len(words) - size + 1):
                named = windows.setdefault(b" ".join(words[start : start + size]), set())
                if item is not None:
                    named.add(item)
    return windows, known, sorted(sizes)


def find_windows(words: list[bytes], table: tuple) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges covered by benchmark windows, merged and in order, and the items hit."""
    windows, known, sizes = table
    known_before = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([known.get(word, 0) for word in words], out=known_before[1:])
    hits, items = [], set()
    for size in sizes:
        if size > len(words):
            break
        # Only stretches made of benchmark words alone can match; most texts have none.
        for start in np.flatnonzero(known_before[size:] - known_before[:-size] == size).tolist():
            found = windows.get(b" ".join(words[start : start + size]))
            if found is not None:
                hits.append((start, start + size))
                items |= found
    return merged(hits), items


def cut_windows(text: bytes, table: tuple) -> bytes:
    """The text without benchmark windows, nor any that come about where the rest joins."""
    while hits := find_windows(normal_words(text), table)[0]:
        places = [m.span() for m in _WORD.finditer(text)]
        kept, at = [], 0
        for start, end in hits:
            kept.append(text[at : places[start][0]])
            at = places[end - 1][1]
        text = b"".join([*kept, text[at:]])
    return text


def _tables(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast window tables of bounded size that cover the benchmark, and whether more follow."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        table = window_table([(row["item"], row["text"].encode()) for row in part], window)
        yield benchmark.sparkSession.sparkContext.broadcast(table), block + 1 < blocks


def _scan(table: Broadcast, keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add a table's hits to rows of (id, text, n_words, hits, items)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, all_hits, all_items = [], [], []
            for text, hits, items in zip(batch.column(1), batch.column(3), batch.column(4), strict=True):
                words = normal_words(text.as_py())
                found, named = find_windows(words, table.value)
                counts.append(len(words))
                all_hits.append(merged([*map(tuple, hits.as_py()), *found]))
                all_items.append(sorted({*items.as_py(), *named}))
            columns = [
                batch.column(0),
                batch.column(1) if keep_text else pa.nulls(len(batch), pa.binary()),
                pa.array(counts, pa.int64()),
                pa.array(all_hits, pa.list_(pa.list_(pa.int64()))),
                pa.array(all_items, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return scan


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Return per document: id, ``n_words``, ``hits`` (word ranges, end excluded) and ``items``.

    Benchmark items without words are ignored; those without an id give hits, but no entry in
    ``items``. A null document text has no words and no hits. Rows are treated one by one, whether or not their ids repeat; columns other than
    the id and the text are ignored.
    """
    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("text", BinaryType()),
            StructField("n_words", LongType()),
            StructField("hits", ArrayType(ArrayType(LongType()))),
            StructField("items", ArrayType(StringType())),
        ]
    )
    rows = docs.select(
        id_col,
        F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<long>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for table, more in _tables(benchmark, window, item_col, "text"):
        rows = rows.mapInArrow(_scan(table, keep_text=more), schema)
        if more:  # the next table is loaded by another job, so one at a time is in memory
            rows = stored(rows, "benchmark-hits")
    return rows.drop("text")


def _is_clean(table: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not find_windows(normal_words(text), table.value)[0] for text in texts], dtype=bool)

    return is_clean


def _cut(table: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf("binary")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else cut_windows(text, table.value))

    return cut


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, spans_only: bool = False, text_col: str = "text"
) -> DataFrame:
    """Drop documents that contain a benchmark window, or with ``spans_only`` cut the windows out.

    All columns are kept; a null text is clean and stays null.
    """
    for table, more in _tables(benchmark, window, "item_id", "text"):
        raw = F.col(text_col).cast("binary")
        docs = docs.withColumn(text_col, _cut(table)(raw).cast("string")) if spans_only else docs.where(_is_clean(table)(raw))
        if more:
            docs = stored(docs, "without-benchmark")
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, by windows of ten words."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit[1] - hit[0])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
