"""Corpus steps against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    contamination,
    mixing,
    near_duplicates,
    page_text,
    quality,
    quality_rules,
    repeated_passages,
    sharding,
    toxicity,
    url_filters,
)
from tidewater.llm.components import connected_components
from tidewater.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo zu den gar hol pim tor".split()


def prose(words: int, seed: int) -> str:
    """Invented words, a capital and a full stop now and then."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(made))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = prose(600, 1)
    texts = [prose(120, n) for n in range(2, 12)]
    texts += [texts[0], texts[0] + " end", texts[1].replace(" ", "  "), long_text, long_text.replace("ba", "be", 1)]
    texts += [None, "", " \n\t ", "One", "one", "x " * 400, "Línea única\n" * 40, texts[2][:300] + texts[3]]
    return [(n, text, "en", f"s{n % 4}" if n % 5 else None, None) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_groups_match_all_pairs(docs, rows):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    prints = [near_duplicates.simhash(text.encode() if text else None) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in ((a, b) for a in group for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 2):
            group[a] = group[b] = min(group[a], group[b])
    for n in range(len(rows)):
        group[n] = group[group[n]]
    assert {n: found[n]["component_id"] for n in found} == dict(enumerate(group))
    assert found[15]["fingerprint"] == "0" * 16


@pytest.mark.parametrize("crowded", [near_duplicates.CROWDED, 12, 1])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_find_every_close_fingerprint(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    draw = random.Random(5)
    centre = draw.getrandbits(63)
    prints = {centre} | {centre ^ (1 << a) ^ (1 << b) for a, b in (draw.sample(range(63), 2) for _ in range(60))}
    prints |= {draw.getrandbits(63) for _ in range(60)}
    nodes = {p: n for n, p in enumerate(sorted(prints))}
    points = spark.createDataFrame([*nodes.items()], "fp long, node long")
    close = [(nodes[a], nodes[b]) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits]
    links = near_duplicates._links(points, max_bits)
    assert {tuple(sorted(r)) for r in links.collect()} <= {tuple(sorted(pair)) for pair in close}
    groups = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert set(groups) == {n for pair in close for n in pair}
    assert all(groups[a] == groups[b] for a, b in close)


def test_exploded_fingerprints_are_never_broadcast(spark):
    points = stored(spark.range(100).selectExpr("xxhash64(id) as fp", "id as node"), "points")
    for joined in (near_duplicates._grid_meetings(points.select("fp")), near_duplicates._links(points, 2)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    order = list(range(150))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (900, 901)], "a long, b long")
    assert dict(connected_components(links).groupBy("component").count().collect()) == {0: 150, 900: 2}


def test_one_document_of_each_group_stays(docs, spark):
    extra = docs.union(spark.createDataFrame([(None, "no id", None, None, 1), (0, "again", None, None, 1)], SCHEMA))
    kept = near_duplicates.one_per_group(extra)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(None) == 1 and ids.count(0) == 2 and 10 not in ids


def test_different_texts_under_one_id_stay(spark):
    texts = [(3, prose(90, 1)), (5, prose(90, 1)), (5, prose(90, 2)), (8, prose(90, 2)), (5, prose(90, 3)), (5, prose(90, 3))]
    kept = near_duplicates.one_per_group(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted({texts[0], texts[2], texts[4]})


def jump(key: int, shards: int) -> int:
    shard, after = -1, 0
    while after < shards:
        shard, key = after, (key * 2862933555777941757 + 1) % 2**64
        after = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_shards_follow_jump_hashing_and_slots_have_no_gaps(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("mine").alias("slot"), F.xxhash64(F.col("id").cast("string")).alias("h"))
    found = sharding.assign_shards(rows, "doc_id", 7).collect()
    assert all(r["shard"] == jump(r["h"] % 2**64, 7) and r["grown_shard"] == jump(r["h"] % 2**64, 8) for r in found)
    for shard in range(7):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    assert all(r["grown_shard"] in (r["shard"], 7) for r in found)


def brute_hits(text: str | None, items: dict[str, str]) -> tuple[int, int, set[str]]:
    def split(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, named = split(text), set(), set()
    for item, passage in items.items():
        wanted = split(passage)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit |= set(range(start, start + size))
                named.add(item)
    return len(words), len(hit), named


@pytest.mark.parametrize("block_chars", [contamination.BLOCK_CHARS, 400])
def test_benchmark_hits_match_brute_force(spark, docs, rows, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    items = {"1": rows[0][1][50:400], "2": "ONE", "3": "línea, ÚNICA", "4": "", "5": rows[4][1]}
    benchmark = spark.createDataFrame([*items.items(), ("6", None), (None, "one")], "item_id string, text string")
    for r in contamination.benchmark_hits(docs, benchmark).collect():
        wanted = brute_hits(rows[r["doc_id"]][1], items)
        assert (r["n_words"], sum(b - a for a, b in r["hits"]), set(r["items"])) == wanted
    clean = {n for n, text, *_ in rows if not brute_hits(text, items)[1]}
    assert {r["doc_id"] for r in contamination.without_benchmark(docs, benchmark).collect()} == clean
    cut = contamination.without_benchmark(docs, benchmark, spans_only=True)
    assert cut.count() == len(rows) and contamination.benchmark_hits(cut, benchmark).where("size(hits) > 0").isEmpty()


def test_benchmark_items_without_an_id_count(spark, docs, rows):
    benchmark = spark.createDataFrame([(None, rows[5][1])], "item_id string, text string")
    hit = {r["doc_id"]: r["items"] for r in contamination.benchmark_hits(docs, benchmark).where("size(hits) > 0").collect()}
    assert hit == {5: []}
    assert 5 not in {r["doc_id"] for r in contamination.without_benchmark(docs, benchmark).collect()}


def test_quality_classifier_on_unseen_texts():
    def junk(n: int) -> str:
        return " ".join(w + "$$$" for w in prose(40, n).split()) if n % 2 else "Same " * 50

    examples = [(junk(n) if n % 3 == 0 else prose(50, n), int(n % 3 != 0)) for n in range(150)]
    classifier = quality.train(examples[:100])
    words = quality.WordEvidence(classifier)
    assert all((quality.probability(t, words, classifier.start) >= 0.5) == label for t, label in examples[100:])
    assert quality.probability(None, words, 0.0) == 0.5 and quality.train([]).start == 0.0


def test_quality_reads_the_whole_of_a_long_word(monkeypatch):
    good, bad = (lambda n: prose(50, n).replace(" ", "")), (lambda n: "x" * 20 + "$#" * 200 + "x" * 20)
    ends = "x" * 20
    classifier = quality.train([(ends + good(n) + ends if n % 2 else bad(n), n % 2) for n in range(60)])
    words = quality.WordEvidence(classifier)
    text = ends + good(99) + ends
    found = quality.probability(text, words, classifier.start)
    assert found > 0.5 > quality.probability(bad(0), words, classifier.start) and not words
    monkeypatch.setattr(quality, "_PIECE", 7)
    assert quality.probability(text, words, classifier.start) == pytest.approx(found)


def test_text_counts_match_brute_force(docs, rows):
    for r in quality_rules.text_counts(docs.withColumn("n_words", F.lit("clash"))).collect():
        text = rows[r["doc_id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.split()]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_repeat_words"] == len(repeated) and r["n_dup_lines"] == len(lines) - len(set(lines))


def test_rules_cover_the_bad_examples():
    draw = np.random.default_rng(1)
    figures = {name: draw.uniform(0, 1, 900) for name in quality_rules.FIGURES}
    bad = (figures["symbols_per_word"] > 0.8) | ((figures["characters_per_word"] < 0.3) & (figures["repeated_word_share"] > 0.6))
    rules = quality_rules.learn_rules(figures, bad)
    covered = np.zeros(900, dtype=bool)
    for rule in rules:
        covered |= quality_rules._covers(rule, figures, np.ones(900, dtype=bool))
    assert (covered == bad).mean() > 0.97 and quality_rules.learn_rules(figures, np.zeros(900, dtype=bool)) == []


def test_rules_that_use_a_ratio_twice_let_texts_without_words_pass(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "# # a"), (5, "a b")], "doc_id long, text string")
    for figure in quality_rules.FIGURES:
        between = [quality_rules.Condition(figure, True, 0.5), quality_rules.Condition(figure, False, 0.9)]
        kept = quality_rules.text_counts(docs).select("doc_id", quality_rules.verdict([between]).alias("kept")).collect()
        want = {4: figure != "symbols_per_word"}
        assert {r["doc_id"]: r["kept"] for r in kept} == {n: want.get(n, True) for n in range(1, 6)}


def test_url_rules_and_model(spark):
    urls = {
        "https://A.Example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://news.example.org/fr/": ("news.example.org", "/fr/", "org/fr/", "allow"),
        "http://notexample.com/de/1#a": ("notexample.com", "/de/1", None, "allow"),
        "x://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://m.casino-win.example.com/en/4": ("m.casino-win.example.com", "/en/4", None, "block"),
        "no address": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string")
    model = url_filters.train(url_filters.labelled_examples())
    found = {r["page_id"]: tuple(r)[1:] for r in url_filters.judge(pages, url_filters.PAGE_RULES, model).collect()}
    assert found == {**dict(enumerate(urls.values())), 99: ("", "", None, "allow")}
    examples, right = url_filters.labelled_examples(), 0
    random.Random(2).shuffle(examples)
    for fold in range(5):
        part = url_filters.train([e for i, e in enumerate(examples) if i % 5 != fold])
        right += sum((part.probability(h, p) >= 0.5) == b for h, p, b in examples[fold::5])
    assert right / len(examples) > 0.8


def test_targets_match_step_by_step_sharing(spark):
    sizes = {"a": 10, "b": 500, "c": 90, "d": 0, "e": 40, None: 360}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1], strict=True))
    left, open_ones, wanted = 1000.0, set(sizes), dict.fromkeys(sizes, 0.0)
    while full := {s for s in open_ones if left * weights[s] / sum(weights[o] for o in open_ones) > 3 * sizes[s]}:
        wanted |= {s: 3.0 * sizes[s] for s in full}
        left, open_ones = left - sum(3 * sizes[s] for s in full), open_ones - full
    wanted |= {s: left * weights[s] / sum(weights[o] for o in open_ones) for s in open_ones}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table, [5, 2, 1], 3).collect()}
    assert found == pytest.approx(wanted)


def test_mix_repeats_documents_as_stated(spark, docs):
    many = spark.createDataFrame([(n, prose(20 + n % 50, n), None, f"s{n % 3}", n) for n in range(600)], SCHEMA)
    table = {r["doc_id"]: r for r in mixing.mixture(many, [5, 2, 1]).collect()}
    totals = Counter()
    for r in table.values():
        totals[r["target"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken - target) < 0.02 * target for target, taken in totals.items())
    mixed = Counter(r["doc_id"] for r in mixing.mix(many, [5, 2, 1]).collect())
    assert all(mixed[n] * r["size"] == r["taken"] for n, r in table.items())
    assert mixing.mixture(docs, [5, 2, 1]).count() == docs.count()


def test_repeated_bytes_match_brute_force(docs, rows):
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(text[i : i + 200] for text in texts for i in range(len(text) - 199))
    found = {r["doc_id"]: r for r in repeated_passages.without_repeats(docs).collect()}
    for n, text in enumerate(texts):
        gone = {i + k for i in range(len(text) - 199) if counts[text[i : i + 200]] > 1 for k in range(200)}
        assert bytes(found[n]["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert found[n]["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = prose(3000, 8).encode()
    covered = [start + k for start, strings, *_ in repeated_passages.stretches(text) for k in range(strings)]
    assert covered == list(range(len(text) - 199))
    monkeypatch.setattr(repeated_passages, "_PIECE", 1000)
    pieces = [start + k for start, strings, *_ in repeated_passages.stretches(text) for k in range(strings)]
    assert pieces == covered


def test_main_text_leaves_out_what_is_not_the_article():
    story = "<p>First, a long paragraph, with commas, about rivers &amp; hills.<p>Second\n paragraph, also\tlong, on <a href=x>boats</a>.</p>"
    wanted = "First, a long paragraph, with commas, about rivers & hills.\n\nSecond paragraph, also long, on boats."
    around = "<nav><li><a>Home</a></nav><div class='cookie-notice'>We use cookies, many, many cookies, all day long.</div>"
    after = "<div id=comments><p>Nice, nice, very nice, I say, truly nice.</div><form>Name<input></form><footer>&copy; us</footer>"
    assert page_text.main_text(f"<body>{around}<article>{story}</article>{after}") == wanted
    assert page_text.main_text(f"<body>{around}<div><div class=story>{story}</div></div>{after}<script>var t='<p>';</script>") == wanted
    assert [page_text.main_text(t) for t in (None, "", "<p>", "<!-- only -->", "plain, text")] == ["", "", "", "", "plain, text"]
    assert page_text.main_text("<div>" * 3000 + "deep text") == "deep text"


def test_names_that_only_mention_an_aside_lose_no_text():
    story = "<p>Rivers, hills, and boats.</p><section id=related-work><h2 id=Social_history>Social history</h2><p>Of boats.</p></section>"
    wanted = "Rivers, hills, and boats.\n\nSocial history\n\nOf boats."
    comments = "<div class=comments><p>Nice, nice, very nice, I say, and longer than all that it is about, by far, so long it is.</p></div>"
    for around in ("<div class='content has-sidebar'>", "<div class=sidebar>", "<form id=search>"):
        assert page_text.main_text(f"<body>{around}<article>{story}{comments}</article>") == wanted
        assert page_text.main_text(f"<body>{around}<div>{story}</div>") == wanted
    assert page_text.main_text(f"<body><div>{story}</div>{comments}") == wanted


def test_text_beside_the_best_element_stays():
    long, short = "<p>" + "Rivers, hills, and boats. " * 40 + "</p>", "<p>A few words, no more.</p>"
    links = "<ul><li><a href=a>Elsewhere</a></li><li><a href=b>Far away</a></li></ul>"
    for tag, around in (("section", "body"), ("article", "body"), ("article", "main")):
        page = f"<{around}><h1>Title</h1><{tag}>{long}</{tag}><h2>More</h2><{tag}>{short}</{tag}>{links if around == 'body' else ''}</{around}>"
        assert page_text.main_text(page).split("\n\n")[::2] == ["Title", "More"]
        assert page_text.main_text(page).endswith("More\n\nA few words, no more.")


def test_empty_tables_give_empty_results(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_duplicates.near_duplicate_groups(no_docs),
        near_duplicates.one_per_group(no_docs),
        sharding.assign_shards(no_docs, "doc_id", 4),
        contamination.benchmark_hits(no_docs, benchmark),
        toxicity.without_toxic(no_docs, labels),
        quality.score(no_docs, quality.train([])),
        quality_rules.text_counts(no_docs),
        url_filters.judge(pages, url_filters.PAGE_RULES, url_filters.train([])),
        mixing.mixture(no_docs, [5, 2, 1]),
        mixing.mix(no_docs, [5, 2, 1]),
        repeated_passages.without_repeats(no_docs),
        page_text.page_texts(pages),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert quality_rules.train(no_docs, labels) == []


def test_extra_columns_with_the_steps_own_names(docs):
    extra = docs
    for name in ("fp", "id", "key", "row", "size", "copies", "score", "ranges", "hits", "_label", "shard", "component_id"):
        extra = extra.withColumn(name, F.lit("mine"))
    n = docs.count()
    assert near_duplicates.near_duplicate_groups(extra).count() == n
    assert near_duplicates.one_per_group(extra).columns == extra.columns
    assert sharding.assign_shards(extra, "doc_id", 4).count() == n
    assert mixing.mix(extra, [1.0]).columns == extra.columns
    assert repeated_passages.without_repeats(extra).count() == n
    assert quality_rules.text_counts(extra).count() == n
