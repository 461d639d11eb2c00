"""Packing into sequences: every token once, no gaps, and few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_the_tokenizers_library(vocabulary):
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    encode = packing.byte_bpe(vocabulary)
    draw = random.Random(4)
    letters = [*map(chr, range(0x250)), *"    \n\t\r 　'stmdrevl" * 12, *"漢字かなкотשלום😀"]
    texts = ["".join(draw.choices(letters, k=15)) for _ in range(2000)]
    for text in [*texts, "", "<|endoftext|>", "a" * 50_000, " " * 50_000 + "a", "\n " * 20_000]:
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_best_fit_uses_the_fullest_sequence_that_fits():
    bins, offsets = packing.best_fit([3, 6, 5, 4, 2], 10)
    assert (bins, offsets) == ([1, 0, 1, 0, 1], [5, 0, 0, 6, 8])


def test_only_the_first_piece_is_shorter():
    assert packing.cut(10, 4) == [(0, 2), (2, 4), (6, 4)]
    assert packing.cut(8, 4) == [(0, 4), (4, 4)]
    assert packing.cut(1, 4) == [(0, 1)]


@pytest.mark.parametrize("group_tokens", [200, packing.GROUP_TOKENS])
def test_every_token_has_one_place(spark, vocabulary, monkeypatch, group_tokens):
    monkeypatch.setattr(packing, "GROUP_TOKENS", group_tokens)  # small groups make a tree of several levels
    draw = random.Random(9)
    texts = ["".join(draw.choices("ab cd, ef\n", k=draw.choice([5, 20, 60, 300]))) for _ in range(900)]
    texts += [None, "", "same text"] + ["same text"] * 300
    rows = [(n if n % 7 else None, text, "clash") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bin string").repartition(5)
    found = packing.pack_documents(docs, vocabulary, end_id=2, capacity=64).collect()

    encode = packing.byte_bpe(vocabulary)
    want = sorted((n or -1, tuple([*encode(text or ""), 2])) for n, text, _ in rows)
    by_document: dict = {}
    sequences: dict = {}
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64
        if r["doc_id"] is not None:
            by_document.setdefault(r["doc_id"], []).append((r["piece"], r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for n, pieces in by_document.items():
        pieces.sort()
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == np.cumsum([0, *(len(p[2]) for p in pieces[:-1])]).tolist()
        assert (n, tuple(i for p in pieces for i in p[2])) in want
    assert len(by_document) == sum(n is not None for n, _, _ in rows)
    assert sum(r["length"] for r in found) == sum(len(ids) for _, ids in want)
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places[:-1])]).tolist()
        assert sum(p[1] for p in places) <= 64
    assert len(sequences) <= 1.1 * sum(len(ids) for _, ids in want) / 64


def test_no_documents(spark, vocabulary):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary, 2).count() == 0
