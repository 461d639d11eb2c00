"""Repeating stretches of text against a version that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm.periodic_runs import SquareCatcher, periodic_runs, run_summary


def all_runs(words: list, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = period
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= (repeats - 1) * period:
                    found.setdefault((start - period, at), period)
                start = at + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_match_every_period_however_the_words_arrive(repeats):
    draw = random.Random(repeats)
    for _ in range(200):
        words = draw.choices(range(draw.choice([1, 2, 3, 6])), k=draw.randrange(60))
        loop = draw.choices(range(6), k=draw.randrange(1, 9))
        words = words[:20] + loop * draw.randrange(6) + words[20:]
        whole, by_parts = (SquareCatcher(repeats, len(words) // repeats) for _ in range(2))
        whole.append(np.array(words, np.int64))
        at = 0
        while at < len(words):
            step = draw.choice([1, 2, 9, 40])
            by_parts.append(np.array(words[at : at + step], np.int64))
            at += step
        assert whole.runs() == by_parts.runs() == all_runs(words, repeats)


def test_long_loops_take_little_time():
    for words in (np.zeros(400_000, np.int64), np.arange(400_000) % 7, np.tile(np.arange(100_000), 4)):
        catcher = SquareCatcher(4, 100_000)
        catcher.append(words)
        assert catcher.runs() == [(0, 400_000, len(np.unique(words)))]


def test_texts_are_collapsed_one_by_one(spark):
    texts = {
        1: "so " + "on and " * 5 + "end",
        2: "on and " * 5,
        3: None,
        4: " \n\t",
        5: "a b\n" * 3,
        6: "x y " * 6,
        7: "no loop here",
    }
    rows = [(n, text, "clash", 0) for n, text in texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int")
    found = periodic_runs(docs).collect()
    assert len(found) == 14
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in found}
    assert got == {
        1: ([(1, 10, 2)], "so on and end"),
        2: ([(0, 10, 2)], "on and"),
        3: ([], ""),
        4: ([], ""),
        5: ([], "a b a b a b"),
        6: ([(0, 6, 1)], "x y"),
        7: ([], "no loop here"),
    }
    summary = {r["doc_id"]: r for r in run_summary(docs).collect()}
    assert tuple(summary[1])[1:6] == (1, 1, 10, 2, 5000) and tuple(summary[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_most_repetitive_run_is_exact_and_ties_go_to_the_first(spark):
    text = " ".join(["a"] * 9 + ["x"] + ["b", "c"] * 9 + ["y"] + ["d"] * 9)
    row = run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 0, 9, 1)
