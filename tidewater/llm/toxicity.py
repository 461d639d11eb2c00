"""Toxicity by a weighted grammar over clauses.

Three machines read a text one after the other. The first turns words into roles: insult, threat,
speaker, target, negation, reported speech. The second follows who threatens whom through a clause.
The third finds the clause's matches: an insult aimed at somebody, an insult at nobody named, a
completed threat, and any of them denied or only reported. A verb like "shoot" alone matches nothing.
Every kind of match has its own weight.

Roles of common words are listed below. Insults differ from corpus to corpus, so their stems are
learned from labelled documents, and so are the weights of the matches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.samples import held_out, labelled_texts
from tidewater.sources.lake import read_table

#: Common words by the role they play in a clause.
ROLES = {
    "target": "you your yours you're yourself u ur he him himself she her herself they them themselves du dich dir ihr "
    "euch dein deine tu te toi vous votre ton ta tú ti usted ustedes vosotros tus 你 您 他 她 お前",
    "speaker": "i i'll i'm we we'll ich wir je j'ai nous yo voy vamos nosotros 我 俺",
    "threat": "kill murder hurt shoot stab destroy töten umbringen tuer frapper matar golpear 杀 殺",
    "negation": "not no never isn't aren't don't won't nicht kein keine nie pas jamais ni nunca jamás 不 没",
    "report": "said says called wrote claimed quoted reported sagte sagt nannte schrieb dit disait appelé écrit dijo dice "
    "llamó escribió 说 說",
}
_ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}

#: How a threat comes about: the state after each role. Others who "shoot" threaten nobody, a speaker who shoots
#: "you" does, in any order of the three, and so does a command that opens the clause.
_THREAT_STEPS = {
    ("opening", "threat"): "threatening",
    ("opening", "speaker"): "speaking",
    ("opening", "target"): "naming",
    ("midway", "speaker"): "speaking",
    ("midway", "target"): "naming",
    ("naming", "speaker"): "facing",
    ("speaking", "threat"): "threatening",
    ("speaking", "target"): "facing",
    ("threatening", "target"): "complete",
    ("facing", "threat"): "complete",
}

#: The kinds of match, and how much each weighs against the others before labelled texts say more.
MATCHES = {"aimed": 1.25, "unaimed": 1.0, "threat": 1.25, "denied": 0.5, "reported": 0.5}
#: A negation reaches so many words ahead.
NEGATION_REACH = 3

_CLAUSE_ENDS = re.compile(r"[.!?;|\n。！？；]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
_UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]"
_UNSPACED_RUN = re.compile(f"{_UNSPACED}+")
_WORD_OR_UNSPACED = re.compile(f"{_UNSPACED}+|{_WORD.pattern}")
_UNSPACED_STEM = 6
_MAX_STEM, _MIN_STEM, _MIN_UNSPACED, _MIN_INNER = 10, 4, 2, 5
_MIN_EVIDENCE, _MIN_WEIGHT, _CACHED_WORDS = 12.0, 2.0, 300_000
#: A text that repeats a word counts it so many times at most when stems are learned.
_REPEATS = 2


def _every_start(run: re.Match) -> str:
    """In a run without spaces a word may begin at any character."""
    text = run.group()
    return f" {' '.join([text[i : i + _UNSPACED_STEM] for i in range(len(text))])} "


def clauses(text: str) -> Iterator[list[str]]:
    """The words of each clause, lower-cased."""
    text, word = text.lower(), _WORD
    unspaced = not text.isascii() and _UNSPACED_RUN.search(text)
    for part in _CLAUSE_ENDS.split(text):
        if unspaced:
            part, word = _UNSPACED_RUN.sub(_every_start, part), _WORD_OR_UNSPACED
        if found := word.findall(part):
            yield found


def _stems(word: str) -> list[str]:
    """The beginnings of a word that may be the stem of an insult."""
    shortest = _MIN_STEM if word.isascii() or not _UNSPACED_RUN.match(word) else _MIN_UNSPACED
    return [word[:size] for size in range(shortest, min(len(word), _MAX_STEM) + 1)]


class Roles(dict):
    """First machine: word to role and weight.

    An insult is any word that begins with a known stem, or holds one that may stand within a compound.
    """

    def __init__(self, grammar: Grammar):
        super().__init__()
        self.stems = grammar.stems
        self.lengths = sorted({len(s) for s in self.stems}, reverse=True)
        self.inner = grammar.inner
        self.inner_lengths = sorted({len(s) for s in self.inner}, reverse=True)
        self.inner_starts = {s[:_MIN_INNER] for s in self.inner}

    def within(self, word: str) -> str | None:
        """The first stem that stands within a word, after its beginning."""
        places = range(1, len(word) - _MIN_INNER + 1)
        if self.inner_starts.isdisjoint([word[at : at + _MIN_INNER] for at in places]):
            return None
        parts = (word[at : at + n] for at in places for n in self.inner_lengths)
        return next((part for part in parts if part in self.inner), None)

    def __missing__(self, word: str) -> tuple[str, float] | None:
        role = None
        if stem := next((word[:n] for n in self.lengths if word[:n] in self.stems), None):
            role = ("insult", self.stems[stem])
        elif stem := self.within(word):
            role = ("insult", self.stems[stem])
        else:
            starts = (word[:2], word[:1]) if _UNSPACED_RUN.match(word) else (word,)
            if name := next((_ROLE_OF[start] for start in starts if start in _ROLE_OF), None):
                role = (name, 0.0)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = role
        return role


def clause_matches(roles: list[tuple[str, float] | None], threat_weight: float) -> Iterator[tuple[str, float]]:
    """Second and third machine: the kind and weight of a clause's matches, given the roles of its words in order."""
    threat, reported, negated_until = "opening", False, -1
    aimed = any(role is not None and role[0] == "target" for role in roles)
    for at, role in enumerate(roles):
        kind, weight = role or ("", 0.0)
        if kind == "negation":
            negated_until = at + NEGATION_REACH
        elif kind == "report":
            reported = True
        threat = _THREAT_STEPS.get((threat, kind), "midway" if threat == "opening" else threat)
        match = ("aimed" if aimed else "unaimed") if kind == "insult" else None
        if threat == "complete":
            match, weight, threat = "threat", threat_weight, "midway"
        if match:
            yield "reported" if reported else "denied" if at <= negated_until else match, weight


def weigh(text: str | None, roles: Roles, threat_weight: float) -> tuple[list[float], int]:
    """The weight of each kind of match in a text, in the order of ``MATCHES``, and its number of words."""
    weights, words = dict.fromkeys(MATCHES, 0.0), 0
    for clause in clauses(text or ""):
        found = [roles[word] for word in clause]
        words += len(found)
        if any([role is not None and role[0] in ("insult", "threat") for role in found]):
            for kind, weight in clause_matches(found, threat_weight):
                weights[kind] += weight
    return list(weights.values()), words


def learn_stems(examples: list[tuple[str, int]]) -> tuple[dict[str, float], set[str]]:
    """Insult stems with their weights, and those that may stand within a longer word, from labelled texts.

    A stem's weight is the logarithm of how much more often its words occur in toxic texts. Stems
    are taken in the order of their evidence (log-likelihood ratio of the two rates), and the
    words of a taken stem no longer count for its other stems. A stem may stand within a word
    ("numbskull" within "meganumbskull") if no clean text has a word that holds it so.
    """
    counts = (Counter(), Counter())
    documents: Counter = Counter()
    for text, label in examples:
        found = Counter(word for clause in clauses(text) for word in clause)
        found = Counter({word: min(n, _REPEATS) for word, n in found.items()})
        counts[label].update(found)
        if label:
            documents.update({stem for word in found for stem in _stems(word)})
    totals = [max(1, sum(c.values())) for c in counts]
    clean, toxic = Counter(), Counter()
    for label, into in ((0, clean), (1, toxic)):
        for word, n in counts[label].items():
            for stem in _stems(word):
                into[stem] += n
    share = totals[1] / sum(totals)

    def weight(stem: str) -> float:
        return math.log((toxic[stem] + 0.5) / totals[1] * totals[0] / (clean[stem] + 0.5))

    def evidence(stem: str) -> float:
        a, b = toxic[stem], clean[stem]
        if a <= 0 or weight(stem) < _MIN_WEIGHT:
            return 0.0
        return a * math.log(a / (a + b) / share) + (b * math.log(b / (a + b) / (1 - share)) if b else 0.0)

    # One text that repeats a word is no evidence: a stem needs several toxic texts.
    wanted = {s: found for s in toxic if documents[s] >= 3 and (found := evidence(s)) >= _MIN_EVIDENCE}
    vocabulary = [sorted(c) for c in counts]
    within_clean = " ".join([word[1:] for word in vocabulary[0]])
    stems: dict[str, float] = {}
    while wanted:
        best = max(wanted, key=lambda s: (wanted[s], len(s), s))
        stems[best] = weight(best)
        changed = {best}
        for label, into in ((0, clean), (1, toxic)):
            for at in range(bisect_left(vocabulary[label], best), len(vocabulary[label])):
                word = vocabulary[label][at]
                if not word.startswith(best):
                    break
                n = counts[label].pop(word, 0)
                for stem in _stems(word):
                    into[stem] -= n
                    changed.add(stem)
        for stem in changed & wanted.keys():
            wanted[stem] = evidence(stem)
            if wanted[stem] < _MIN_EVIDENCE:
                del wanted[stem]
    inner = {s for s in stems if len(s) >= _MIN_INNER and s not in within_clean}
    return stems, inner


@dataclass
class Grammar:
    """What scoring needs: the insult stems and how matches and length turn into a probability."""

    stems: dict[str, float]
    inner: set[str]
    #: What a completed threat weighs: as much as a strong insult.
    threat_weight: float
    #: Log-odds of being toxic: for each kind of match by its weight, for each word, and to start with.
    per_match: list[float]
    per_word: float
    start: float

    def probability(self, text: str | None, roles: Roles) -> float:
        matches, words = weigh(text, roles, self.threat_weight)
        odds = self.start + sum(a * b for a, b in zip(self.per_match, matches, strict=True)) + self.per_word * words
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _fit(figures: np.ndarray, labels: np.ndarray, expected: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; ``trust`` says how firmly a weight holds to what is expected."""
    w = expected.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(figures @ w, -30, 30)))
        gradient = figures.T @ (labels - p) - trust * (w - expected)
        w += np.linalg.solve((figures * (p * (1 - p))[:, None]).T @ figures + np.diag(trust), gradient)
    return w


def train(examples: list[tuple[str, int]]) -> Grammar:
    """Learn a grammar from texts labelled 1 (toxic) or 0.

    A first regression learns what matches weigh together, in the proportions of ``MATCHES``; a second
    one then lets each kind depart from that as far as the labelled texts speak for it. Without
    examples of both labels nothing matches but threats.
    """
    stems, inner = learn_stems(examples)
    prior = np.array(list(MATCHES.values()))
    threat_weight = float(np.quantile([*stems.values()] or [_MIN_WEIGHT], 0.75))
    grammar = Grammar(stems, inner, threat_weight, prior.tolist(), -0.02, -2.0)
    labels = np.array([label for _, label in examples], dtype=float)
    if len(set(labels)) < 2:
        return grammar
    roles = Roles(grammar)
    found = [weigh(text, roles, grammar.threat_weight) for text, _ in examples]
    matches, words = np.array([m for m, _ in found]), np.array([n for _, n in found], dtype=float)
    together = matches @ prior
    ones, by_match, by_word = np.ones(len(labels)), max(together.std(), 1e-9), max(words.std(), 1e-9)
    start, per_match, per_word = _fit(
        np.column_stack([ones, together / by_match, words / by_word]), labels, np.zeros(3), np.full(3, 0.1)
    )
    weights = _fit(
        np.column_stack([ones, matches / by_match, words / by_word]),
        labels,
        np.array([start, *(per_match * prior), per_word]),
        np.array([0.1, *np.ones(len(prior)), 0.1]),
    )
    grammar.start, grammar.per_word = float(weights[0]), float(weights[-1] / by_word)
    grammar.per_match = (weights[1:-1] / by_match).tolist()
    return grammar


def score(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, score)`` per document: the probability that the text is toxic.

    Whole texts are scored. A null or empty text has no clauses and gets the score of no match.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roles = Roles(grammar)
        for batch in batches:
            scores = [grammar.probability(text.as_py(), roles) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("score", DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Drop the documents whose score is ``limit`` or more; columns stay as they are."""
    grammar = train(labelled_texts(docs, labels, "toxic"))

    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        roles = Roles(grammar)
        return pd.Series([grammar.probability(text, roles) < limit for text in texts], dtype=bool)

    return docs.where(is_clean("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    grammar = train(labelled_texts(docs, read_table(spark, data_dir, "labels"), "toxic"))
    return score(docs, grammar).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
