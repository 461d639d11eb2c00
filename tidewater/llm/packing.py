"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised where they are read, and each task packs its pieces in groups of bounded
size: the longest first, each into the fullest sequence that still holds it. Sequences without
useful room are final. The others go up a tree as items of their own: each node takes the open
sequences of up to ``FAN_IN`` nodes below and packs them again, until one node is left.

A node passes on little, whatever the corpus holds. At most one of its sequences is half empty or
more, as two of them would have been joined. Only such ones can still move, so of the fuller ones no
more than ``FAN_IN`` of each length can ever be filled further up.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tables import stored
from tidewater.sources.lake import read_table

#: Nodes whose open sequences are packed together at the next level of the tree.
FAN_IN = 16
#: Tokens that a task packs at once (four bytes each).
GROUP_TOKENS = 8_000_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s{10000}")


def byte_bpe(vocabulary: str) -> Callable[[str], list[int]]:
    """An encoder for a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    It gives the ids of that library, but mostly takes them from ``tiktoken``, which is several times
    faster and only fails on very long stretches of white space. Names of special tokens in a text
    are ordinary text.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    parsed = json.loads(vocabulary)
    special = {token["content"] for token in parsed["added_tokens"]}
    ranks = {bytes(map(letters.get, t)): n for t, n in parsed["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_str(vocabulary)
    slow.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        return slow.encode(text, add_special_tokens=False).ids if _LONG_GAP.search(text) else fast.encode_ordinary(text)

    return encode


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each item, the longest placed first.

    Each item goes into the sequence with the least room that holds it, or opens a new one.
    """
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some sequence has room for r more tokens
    bins, offsets, count = [0] * len(sizes), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            bins[item] = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bins[item] = capacity, count
            count += 1
        offsets[item] = capacity - room
        if left := room - size:
            with_room[left].append(bins[item])
            rooms |= 1 << left
    return bins, offsets


def open_bins(fills: list[int], capacity: int) -> list[bool]:
    """Which sequences a node passes on: those half empty or more, and ``FAN_IN`` of each other length."""
    seen: Counter[int] = Counter()
    passed = []
    for fill in fills:
        seen[fill] += 1
        passed.append(fill < capacity and (2 * fill <= capacity or seen[fill] <= FAN_IN))
    return passed


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than a sequence."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def _pack_partition(vocabulary: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(pieces: list[tuple], group: int, schema: pa.Schema) -> pa.RecordBatch:
        bins, offsets = best_fit([piece[3] for piece in pieces], capacity)
        fills = [0] * (max(bins) + 1)
        for n, piece in zip(bins, pieces, strict=True):
            fills[n] += piece[3]
        passed = open_bins(fills, capacity)
        node = (TaskContext.get().partitionId() << 16) + group
        # An open sequence is described once, by the piece that it begins with.
        opens = [fills[n] if passed[n] and not offset else None for n, offset in zip(bins, offsets, strict=True)]
        columns = [*zip(*pieces, strict=True), [(node << 24) + n for n in bins], offsets, opens, [node] * len(pieces)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, tokens, group = byte_bpe(vocabulary), [], 0, 0
        for batch in batches:
            names = ["piece", "start", "length", "ids", "bin", "offset", "open", "node"]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            schema = pa.schema([batch.schema.field(0), *map(pa.field, names, kinds)])
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for n, (start, length) in enumerate(cut(len(ids), capacity)):
                    pieces.append((key, n, start, length, ids[start : start + length].tobytes()))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    yield packed(pieces, group, schema)
                    pieces, tokens, group = [], 0, group + 1
        if pieces:
            yield packed(pieces, group, schema)

    return pack


def _pack_bins(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pack the open sequences of several nodes: where each begins now, and which stay open."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "bin"], ascending=False, ignore_index=True)
        bins, offsets = best_fit(rows["size"].tolist(), capacity)
        fills = np.bincount(bins, weights=rows["size"]).astype(int)
        homes = dict(zip(bins[::-1], rows["bin"][::-1], strict=True))  # the first item of each
        passed = open_bins(fills.tolist(), capacity)
        return rows.assign(
            home=[homes[n] for n in bins],
            shift=offsets,
            size=fills[bins],
            open=[passed[n] and not offset for n, offset in zip(bins, offsets, strict=True)],
        )

    return pack


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the pieces of all documents with their place in the sequences.

    ``vocabulary`` is the content of a vocabulary file (see ``byte_bpe``). Each document ends with
    ``end_id``; a null or empty text is that token alone. Only documents longer than ``capacity``
    are cut. Columns: id, ``piece``, ``start`` (in its document), ``length``, ``ids`` (32-bit
    little-endian), ``sequence_id`` and ``offset``, without gaps in a sequence. Rows are treated one
    by one, whether or not their ids repeat; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = "piece int, start long, length long, ids binary, bin long, offset long, open long, node long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(_pack_partition(vocabulary, end_id, capacity), f"id {id_type}, {columns}"), "packed-pieces")
    level = pieces.where("open is not null").select("node", "bin", F.col("open").alias("size"))
    nodes = level.select("node").distinct().count()
    moves = docs.sparkSession.createDataFrame([], "bin long, home long, shift long")
    while nodes > 1:
        nodes = math.ceil(nodes / FAN_IN)
        groups = level.withColumn("node", F.pmod(F.xxhash64("node"), F.lit(nodes))).groupBy("node")
        packed = stored(
            groups.applyInPandas(_pack_bins(capacity), "node long, bin long, size long, home long, shift long, open boolean"),
            "packed-sequences",
        )
        moved = packed.where("home != bin").select("bin", "home", "shift")
        # Sequences that moved earlier go along with the one that took them in.
        then = moved.toDF("home", "next_home", "next_shift")
        followed = moves.join(then, "home", "left").select(
            "bin", F.coalesce("next_home", "home").alias("home"), (F.col("shift") + F.coalesce("next_shift", F.lit(0))).alias("shift")
        )
        moves = stored(followed.union(moved), "moved-sequences")
        level = packed.where("open").select("node", "bin", "size")
    return pieces.join(moves, "bin", "left").select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids",
        F.coalesce("home", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1,024 tokens, with a checksum of each piece's ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment variable
    ``TOKENIZER_DIR``. The file is read once and sent to the tasks.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary, end_id=2, capacity=1024)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
