"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint summarises its word shingles; texts that share most shingles get
fingerprints that differ in few bits. Documents are linked when at most two bits differ, and a
group is everything that links reach.

Links are found without comparing fingerprints pairwise. The fingerprint is cut into 32 segments
of two bits, and the number of set bits per segment is a point on a grid. The Manhattan distance of
two points never exceeds the number of differing bits, so fingerprints that link are at most two
steps apart and meet in a cell at most one step from each. Those that meet are compared bit by bit.

Few fingerprints share a cell by chance, but nothing bounds how many can. Where a cell is crowded, its
fingerprints meet at exact values instead: two that differ from a common value in at most one bit
each differ in at most two, and no more than 65 can meet at one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.components import connected_components
from tidewater.llm.tables import look_up, stored
from tidewater.sources.lake import read_table

_BLOCK = 65_536
_EVEN_BITS = 0x5555555555555555
#: A grid cell with more fingerprints is crowded.
CROWDED = 64


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text: a bit is set when more than half of the shingle hashes have it.

    A-Z are lower-cased, words are split at ASCII white space, and shingles count as often as they
    occur. A text with fewer words than a shingle is one shingle; without words it is zero.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(found[i:] for i in range(size)), strict=False)
    hashes = np.fromiter((digest(join(s), 42) for s in shingles), dtype="<u8", count=len(found) - size + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, fp)`` per document, the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fp", LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(scan, schema)


def _grid_meetings(fps: DataFrame) -> DataFrame:
    """Return ``(cell, fp, n)`` for all cells, at one step or none from their fingerprints, that ``n`` > 1 share.

    ``home`` packs the number of set bits (0, 1 or 2) of the 32 segments into fields of two bits.
    A step changes one field by one: between 0 and 1 it flips the field's lower bit, between 1
    and 2 both of its bits.
    """
    upper, lower = F.expr(f"shiftrightunsigned(fp, 1) & {_EVEN_BITS}L"), F.expr(f"fp & {_EVEN_BITS}L")
    homes = fps.select("fp", upper.alias("upper"), lower.alias("lower")).select(
        "fp", F.expr("shiftleft(upper & lower, 1) | (upper ^ lower)").alias("home")
    )
    cells = (
        homes.select("fp", "home", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("segment"))
        .select("fp", "home", F.expr("shiftleft(segment, 1)").alias("at"))
        .select("fp", "home", "at", F.expr("shiftrightunsigned(home, at) & 3").alias("count"))
        .select(
            "fp",
            F.explode(
                F.expr(
                    """array(
                        if(at = 0, home, null),
                        if(count < 2, home ^ shiftleft(1L, at), null),
                        if(count > 0, home ^ shiftleft(3L, at), null))"""
                )
            ).alias("cell"),
        )
        .where("cell is not null")
    )
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark takes exploded rows to be as few as those they came from, and would broadcast them all.
    return cells.join(shared.hint("merge"), "cell")


def _links_in_cells(met: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints of the same cell, each compared with the others there."""
    members = met.groupBy("cell").agg(F.collect_list("fp").alias("members"))
    return members.select("members", F.explode("members").alias("a")).select(
        "a", F.explode(F.expr(f"filter(members, b -> b > a and bit_count(a ^ b) <= {max_bits})")).alias("b")
    )


def _links_at_values(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints that meet at a value.

    Every fingerprint goes to its own value and to the 64 values that differ from it in one bit.
    All that meet at a value link to one of them, so no pair within the meeting is written out.
    """
    values = fps.select(
        "fp", F.explode(F.expr("transform(sequence(-1, 63), b -> if(b < 0, fp, fp ^ shiftleft(1L, b)))")).alias("value")
    )
    met = values.groupBy("value").agg(F.collect_list("fp").alias("members")).where("size(members) > 1")
    # With one bit allowed, only the fingerprint that equals the value is that close to all others.
    hub = "array_min(members)" if max_bits == 2 else "get(filter(members, m -> m = value), 0)"
    return met.select(F.expr(hub).alias("a"), F.explode("members").alias("b")).where(
        f"bit_count(a ^ b) between 1 and {max_bits}"
    )


def _links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``points(fp, node)``, enough to connect all within ``max_bits``."""
    met = stored(_grid_meetings(points.select("fp")), "grid-meetings")
    crowded = met.where(F.col("n") > CROWDED).select("fp").distinct()
    links = _links_in_cells(met.where(F.col("n") <= CROWDED), max_bits).union(_links_at_values(crowded, max_bits)).distinct()
    for end in ("a", "b"):
        nodes = points.select(F.col("fp").alias(end), F.col("node").alias(f"node_{end}"))
        links = links.join(nodes.hint("merge"), end)
    return links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of at most ``max_bits`` (0, 1 or 2) differing
    bits reach, the document itself included. Null and blank texts have fingerprint zero and link
    like any other. A row without an id is never a representative: its component is that of its
    fingerprint, or null. Other columns of ``docs`` are ignored.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    found = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    points = stored(found.groupBy("fp").agg(F.min("id").alias("node")), "fingerprint-nodes")
    groups = points.select(F.col("fp").alias("group_fp"), F.col("node").alias("component_id"))
    if max_bits:
        components = connected_components(_links(points.where("node is not null"), max_bits))
        groups = (
            points.join(components, "node", "left")
            .select(F.col("fp").alias("group_fp"), F.coalesce("component", "node").alias("component_id"))
        )
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return look_up(found, "fp", stored(groups, "groups"), "group_fp").select(F.col("id").alias(id_col), digits, "component_id")


def one_per_group(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Columns stay as they are. Documents are known by id and text together, so different texts under
    one id are different documents, and rows that repeat both are one. Rows without an id can't be
    told apart from each other and all stay.
    """
    known = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = near_duplicate_groups(docs.select(known.alias("known"), text_col), shingle_words, max_bits, "known", text_col)
    kept = stored(groups.where("known = component_id").select("known.*").distinct(), "representatives")
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.struct("*").alias("doc"))
    first = hashed.join(kept, ["id", "text"], "left_semi").dropDuplicates(["id", "text"]).select("doc.*")
    return first.unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
