"""Text quality by supervised subword embeddings.

Every word and every character n-gram of a word has a learned vector in a hashed table. A word is
the average of its own vectors, a document the average of its words, and a softmax layer turns that
average into the probability of good quality. Case and punctuation stay, since they tell junk from
prose, and a word that repeats the one before it counts as a mark of its own.

Training is plain stochastic gradient descent over a bounded sample. For scoring, the output layer
is multiplied into the table once, so each distinct word costs a few additions.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.samples import held_out, labelled_texts
from tidewater.sources.lake import read_table

BUCKETS = 1 << 16
DIMENSIONS = 16
NGRAMS = (3, 4)
#: Stands for a word that repeats the one before it; white space can't occur in a word.
_REPEATED = " repeated "
#: Longer words (encoded data, or whole texts in scripts without spaces) hardly come again and are not kept in memory.
_LONGEST_CACHED = 40
_CACHED_WORDS = 300_000
#: Places of a word whose n-grams are in memory at once.
_PIECE = 10_000


def buckets(word: str) -> Iterator[list[int]]:
    """Table rows of a word, piece by piece: the word itself and all its character n-grams, borders marked."""
    marked = f"<{word}>"
    for start in range(0, len(marked), _PIECE):
        grams = [] if start else [marked]
        grams += [marked[i : i + n] for n in NGRAMS for i in range(start, min(start + _PIECE, len(marked) - n + 1))]
        yield [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]


def marked_words(text: str | None) -> list[str]:
    found = (text or "").split()
    return [_REPEATED if word == before else word for before, word in zip([None, *found], found, strict=False)]


@dataclass
class Classifier:
    """Per table row, how much it speaks for good quality; and where a text without words starts."""

    evidence: np.ndarray
    start: float


class WordEvidence(dict):
    """Evidence of each word, remembered for words of usual length."""

    def __init__(self, classifier: Classifier):
        super().__init__()
        self.table = classifier.evidence.tolist()

    def __missing__(self, word: str) -> float:
        total, count = 0.0, 0
        for rows in buckets(word):
            total += sum(map(self.table.__getitem__, rows))
            count += len(rows)
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = total / count
        return total / count


def probability(text: str | None, words: WordEvidence, start: float) -> float:
    """Probability that a text is of good quality; without words it is that of the output layer alone."""
    found = marked_words(text)
    odds = start + (sum(map(words.__getitem__, found)) / len(found) if found else 0.0)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _averages(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The table rows that a text averages, and their shares."""
    shares: Counter = Counter()
    found = Counter(marked_words(text))
    total = sum(found.values())
    for word, n in found.items():
        rows: Counter = Counter()
        for piece in buckets(word):
            rows.update(piece)
        count = sum(rows.values())
        for row, times in rows.items():
            shares[row] += times * n / count / total
    return np.fromiter(shares.keys(), np.int64, len(shares)), np.fromiter(shares.values(), np.float64, len(shares))


def train(examples: list[tuple[str, int]], epochs: int = 6, rate: float = 4.0, seed: int = 7) -> Classifier:
    """Learn word vectors and output layer from texts labelled 1 (good) or 0.

    The same examples give the same classifier. Without examples every text gets one half.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    inputs = [(*_averages(text), label) for text, label in examples if text and not text.isspace()]
    steps = epochs * len(inputs)
    for step, at in enumerate(np.concatenate([random.permutation(len(inputs)) for _ in range(epochs)]) if inputs else ()):
        rows, shares, label = inputs[int(at)]
        document = shares @ table[rows]
        scores = document @ layer + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label] -= 1
        pace = rate * (1 - step / steps)
        towards = layer @ error
        layer -= pace * np.outer(document, error)
        bias -= 0.05 * pace * error
        table[rows] -= pace * shares[:, None] * towards
    return Classifier(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, score)`` per document. Whole texts are read; null and blank ones have no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEvidence(classifier)
        for batch in batches:
            scores = [probability(text.as_py(), words, classifier.start) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("score", DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train(labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality", rows=2500))
    return score(docs, classifier).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
