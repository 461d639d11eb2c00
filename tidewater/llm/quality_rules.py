"""Quality rules: a decision list learned from labelled statistics, run as one Spark expression.

Documents are described by counts that Spark's own functions take from the whole text. From labelled
documents, sequential covering learns rules one by one: a rule grows by the threshold that gains
most, is cut back on examples that it didn't grow on, and the examples it covers are set aside. The
ordered rules become a conditional expression that anyone can read in the plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.samples import labelled_ids
from tidewater.llm.tables import words
from tidewater.sources.lake import read_table

#: A window of so many words counts as repeated when the text holds it twice.
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20

#: Ratios that rules may look at, in terms of the counts of ``text_counts``. They are null for texts
#: without words: Spark may compute a ratio that a rule uses twice before it looks at ``n_words``.
FIGURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capitals_per_character": "try_divide(n_capitals, word_chars)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "repeated_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "characters_per_word": "try_divide(word_chars, n_words)",
}
_MAX_CONDITIONS, _MAX_RULES, _THRESHOLDS = 4, 12, 40


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression without computing it again."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_words(found: Column) -> Column:
    """How many words lie in a five-word window that the text holds at least twice."""
    count = F.size(found)
    window = F.transform(
        F.sequence(F.lit(0), count - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(REPEAT_WINDOW)]),
    )

    def covered(hashes: Column) -> Column:
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))

        def starts(sorted_windows: Column) -> Column:
            def occurs_twice(window: Column, i: Column) -> Column:
                same = [F.coalesce(F.get(sorted_windows, i + step)["hash"] == window["hash"], F.lit(False)) for step in (-1, 1)]
                return same[0] | same[1]

            return F.sort_array(F.transform(F.filter(sorted_windows, occurs_twice), lambda w: w["start"]))

        def add(sum_: Column, start: Column) -> Column:
            end = start + REPEAT_WINDOW
            return F.struct((sum_["words"] + end - F.greatest(start, sum_["end"])).alias("words"), end.alias("end"))

        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        total = F.aggregate(_let(at, starts), nothing, add, lambda sum_: sum_["words"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    return F.when(count > REPEAT_WINDOW, _let(window, covered)).otherwise(0)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its counts, all long; a null text has none of anything.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, how many of ``#*$%&|<>``;
    ``n_capitals``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, see ``repeated_words``. Other columns stay, unless they have these names.
    """
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace("_text", r"\P{Lu}+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    kept = [c for c in docs.columns if c != text_col and c not in counts]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(*kept, text.alias("_text"))
        .select(*kept, "_text", words(F.col("_text")).alias("_words"), lines.alias("_lines"))
        .select(*kept, *[count.cast("long").alias(name) for name, count in counts.items()])
    )


class Condition(NamedTuple):
    figure: str
    above: bool
    threshold: float

    def covers(self, figures: dict[str, np.ndarray]) -> np.ndarray:
        values = figures[self.figure]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FIGURES[self.figure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def _covers(rule: Rule, figures: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.covers(figures)
    return rows


def _grow(figures: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad examples are covered."""
    rule: Rule = []
    while len(rule) < _MAX_CONDITIONS and (rows & ~bad).any():
        n_bad = (rows & bad).sum()
        before = math.log2(n_bad / rows.sum())
        best, best_gain = None, 1e-9
        for name, values in figures.items():
            levels = np.unique(np.quantile(values[rows & bad], np.linspace(0, 1, _THRESHOLDS)))
            around = np.unique(np.quantile(values[rows & ~bad], np.linspace(0, 1, _THRESHOLDS)))
            # Halfway between neighbouring values, so that unseen documents fall on the right side.
            steps = np.unique(np.concatenate([levels, around]))
            for threshold in (steps[1:] + steps[:-1]) / 2:
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    covered = rows & condition.covers(figures)
                    if hits := (covered & bad).sum():
                        gain = hits * (math.log2(hits / covered.sum()) - before)
                        if gain > best_gain:
                            best, best_gain = condition, gain
        if best is None:
            break
        rule.append(best)
        rows = rows & best.covers(figures)
    return rule


def _worth(rule: Rule, figures: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> float:
    covered = _covers(rule, figures, rows)
    hits, misses = (covered & bad).sum(), (covered & ~bad).sum()
    return (hits - misses) / (hits + misses) if hits + misses else -1.0


def learn_rules(figures: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules that cover bad examples and hardly any good one, in the order to apply them.

    Every third example only prunes. Learning ends when the next rule isn't right more often than
    wrong on those, or when no bad example is left.
    """
    left, prunes = np.ones(len(bad), dtype=bool), np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < _MAX_RULES and (left & ~prunes & bad).any():
        rule = _grow(figures, bad, left & ~prunes)
        shorter = [rule[:n] for n in range(len(rule), 0, -1)]
        rule = max(shorter, key=lambda r: _worth(r, figures, bad, left & prunes), default=[])
        if not rule or _worth(rule, figures, bad, left & prunes) <= 0:
            break
        rules.append(rule)
        left &= ~_covers(rule, figures, left)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept: false at the first rule that covers it, true if none does."""
    decision = F.lit(True)
    for rule in reversed(rules):
        covered = F.lit(True)
        for condition in rule:
            covered = covered & condition.column()
        decision = F.when((F.col("n_words") > 0) & covered, False).otherwise(decision)
    return decision


def train(docs: DataFrame, labels: DataFrame, rows: int = 6000, id_col: str = "doc_id") -> list[Rule]:
    """Learn rules from the statistics of up to ``rows`` labelled documents; none without bad ones.

    Of rows that repeat an id, the one with the smallest statistics counts.
    """
    chosen = docs.join(F.broadcast(labelled_ids(labels, "quality", rows, id_col)), id_col).select(id_col, "text", "_label")
    figures = [F.expr(value).alias(name) for name, value in FIGURES.items()]
    counted = text_counts(chosen).where("n_words > 0").select(id_col, F.struct("_label", *figures).alias("_row"))
    found = counted.groupBy(id_col).agg(F.min("_row").alias("_row")).select(id_col, "_row.*").collect()
    found.sort(key=lambda row: row[id_col])
    table = {name: np.array([row[name] for row in found], dtype=float) for name in FIGURES}
    return learn_rules(table, np.array([row["_label"] == 0 for row in found], dtype=bool))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: a fixed base rule, then the learned decision list."""
    docs = read_table(spark, data_dir, "documents")
    rules = train(docs, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return text_counts(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(rules)).alias("kept"),
    )
