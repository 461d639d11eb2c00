"""Finding stretches of text that repeat themselves: loops of words, lines or whole paragraphs.

A run is a stretch in which every word equals the one a fixed number of words before, its period,
and which can't be made longer. Words are appended to a stream. Whenever a block of 2, 4, 8, ...
words is complete, it looks back for its own copy at the distances that belong to its length. A copy
is a square in the making: its comparison is carried on word by word in both directions, and goes on
with the words appended later until one differs. Squares with the same period that touch become one
run that way.

Each word is hashed once per block length, so the work is in proportion to n log n.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeated_passages import rolling_hashes

#: Words that a task appends at once; documents are grouped up to about this many.
STEP_WORDS = 1 << 18

# Words lie between ASCII white space; other spaces belong to words.
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SquareCatcher:
    """Runs in a stream of word numbers that hold their period at least ``repeats`` times (two or more)."""

    def __init__(self, repeats: int, longest_period: int) -> None:
        self.repeats = repeats
        self.longest_period = longest_period
        self.words = np.zeros(0, np.int64)
        self._matches: dict[tuple[int, int], int] = {}  # (period, first word equal to the one a period before): end
        self._blocks: dict[int, int] = {}  # words in complete blocks that were looked at, by block length

    def append(self, words: np.ndarray) -> None:
        for at in range(0, len(words), STEP_WORDS):
            before = len(self.words)
            self.words = np.concatenate([self.words, words[at : at + STEP_WORDS]])
            for (period, start), end in self._matches.items():
                if end == before:
                    self._matches[period, start] = self._forward(end, period)
            self._catch()
            self._matches = {
                (period, start): end
                for (period, start), end in self._matches.items()
                if end == len(self.words) or end - start >= (self.repeats - 1) * period
            }

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of the runs so far, in order."""
        found: dict[tuple[int, int], int] = {}
        for (period, start), end in sorted(self._matches.items(), reverse=True):
            if end - start >= (self.repeats - 1) * period:
                found[start - period, end] = period
        return sorted((start, end - start, period) for (start, end), period in found.items())

    def _catch(self) -> None:
        size = 1
        while (low := -(-(2 * size - 1) // (self.repeats - 1))) <= self.longest_period:
            # A run with a period in this range has a complete block whose copy lies a period before.
            high = min(-(-(4 * size - 1) // (self.repeats - 1)), self.longest_period + 1)
            done, complete = self._blocks.get(size, 0), len(self.words) // size * size
            if low < high and done < complete:
                self._catch_blocks(size, low, high, done, complete)
                self._blocks[size] = complete
            size *= 2

    def _catch_blocks(self, size: int, low: int, high: int, done: int, complete: int) -> None:
        first = max(done - high + 1, 0)
        hashes = rolling_hashes(self.words[first:complete], size)
        missing = high - 1 - (done - first)  # places before the first word
        before = np.lib.stride_tricks.sliding_window_view(np.pad(hashes, (missing, 0)), high - low)[::size]
        blocks = hashes[done - first :: size]
        rows, columns = np.nonzero(before[: len(blocks)] == blocks[:, None])
        starts, periods = done + rows * size, high - 1 - columns
        real = (starts >= periods) & ~self._within_runs(starts - periods, starts + size, periods)
        starts, periods = starts[real], periods[real]
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        # Neighbouring blocks with the same period belong to one square.
        new = np.ones(len(starts), bool)
        new[1:] = (periods[1:] != periods[:-1]) | (starts[1:] != starts[:-1] + size)
        for start, period in zip(starts[new].tolist(), periods[new].tolist(), strict=True):
            end = self._forward(start, period)
            if end >= start + size:
                self._matches[period, self._backward(start, period)] = end

    def _within_runs(self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Which squares only repeat a known run, their period being a multiple of its own."""
        if not self._matches or not len(starts):
            return np.zeros(len(starts), bool)
        known = np.array(sorted((start - period, end, -period) for (period, start), end in self._matches.items()))
        # Of the runs that begin early enough, the one that reaches furthest, with its smallest period.
        furthest = np.maximum.accumulate(known[:, 1] * len(known) + np.arange(len(known))) % len(known)
        at = np.searchsorted(known[:, 0], starts, side="right") - 1
        run = known[furthest[np.maximum(at, 0)]]
        return (at >= 0) & (run[:, 1] >= ends) & (periods % run[:, 2] == 0)

    def _forward(self, at: int, period: int) -> int:
        """The first word from ``at`` on that differs from the one a period before."""
        step = 32
        while at < len(self.words):
            here = self.words[at : at + step]
            differ = here != self.words[at - period : at - period + len(here)]
            if differ.any():
                return at + int(differ.argmax())
            at, step = at + len(here), step * 2
        return at

    def _backward(self, at: int, period: int) -> int:
        """The first word of the stretch before ``at`` that equals the words a period before."""
        step = 32
        while at > period:
            start = max(at - step, period)
            differ = self.words[start:at] != self.words[start - period : at - period]
            if differ.any():
                return at - int(differ[::-1].argmax())
            at, step = start, step * 2
        return at


def document_runs(texts: list[list[str]], repeats: int, min_length: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words; the texts are appended to one stream.

    After each text comes a word that occurs nowhere else, so no run goes on from text to text.
    """
    known: dict[str, int] = {}
    numbers: list[int] = []
    starts = []
    for n, words in enumerate(texts):
        starts.append(len(numbers))
        numbers += [known.setdefault(word, len(known)) for word in words]
        numbers.append(-1 - n)
    catcher = SquareCatcher(repeats, max(map(len, texts), default=0) // repeats)
    catcher.append(np.array(numbers, np.int64))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = [run for run in catcher.runs() if run[1] >= min_length]
    for text, (start, length, period) in zip(np.searchsorted(starts, [r[0] for r in runs], side="right") - 1, runs, strict=True):
        found[text].append((start - starts[text], length, period))
    return found


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words with each run cut down to its first period, joined by one space."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join(words if kept.all() else np.array(words, object)[kept])


def _scan(repeats: int, min_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, size, first = [], 0, at
                while at < len(batch) and size < STEP_WORDS:
                    texts.append(_WORD.findall(batch.column(1)[at].as_py() or ""))
                    size, at = size + len(texts[-1]), at + 1
                runs = document_runs(texts, repeats, min_length)
                found = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in of_text] for of_text in runs]
                collapsed = [collapse(words, of_text) for words, of_text in zip(texts, runs, strict=True)]
                columns = [batch.column(0)[first:at], pa.array(found, kind), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])

    return scan


def periodic_runs(docs: DataFrame, repeats: int = 4, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per document: id, ``runs`` (start, length, period; in order) and the ``collapsed`` text.

    A run holds its smallest period at least ``repeats`` times and has at least ``min_length`` words.
    The collapsed text keeps the first period of each run. Null and blank texts have no runs and
    collapse to an empty text. Rows are treated one by one, whether or not their ids repeat; other
    columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_scan(repeats, min_length), schema).withColumnRenamed("id", id_col)


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs, the most repetitive run, and checksums of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; of equal ones the first counts.
    """
    found = periodic_runs(docs, repeats=4, min_length=6)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.aggregate(
        "runs",
        none,
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
