"""Samples of labelled documents. All texts are made up here."""

from __future__ import annotations

from tidewater.llm import quality_rules, samples


def test_repeated_ids_do_not_enlarge_the_sample(spark):
    docs = spark.createDataFrame(
        [(n, f"text {n} {copy}") for n in range(40) for copy in range(30 if n == 7 else 1)] + [(None, "no id"), (41, None)],
        "doc_id long, text string",
    )
    labels = spark.createDataFrame([(n, n % 2) for n in [*range(42), 7, 7]] + [(3, None), (None, 1)], "doc_id long, toxic int")
    whole = samples.labelled_texts(docs, labels, "toxic")
    ids = [int(text.split()[1]) for text, _ in whole]
    assert len(set(ids)) == len(ids) > 20 and all(label == n % 2 for n, (_, label) in zip(ids, whole, strict=True))
    assert samples.labelled_texts(docs.repartition(5), labels, "toxic") == whole
    assert len(samples.labelled_texts(docs, labels, "toxic", rows=5)) <= 5


def test_rules_learn_one_row_per_id(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(quality_rules, "learn_rules", lambda figures, bad: seen.update(rows=len(bad)) or [])
    docs = spark.createDataFrame([(n % 20, f"some words {n}") for n in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(20)], "doc_id long, quality int")
    quality_rules.train(docs, labels)
    assert 0 < seen["rows"] <= 20
