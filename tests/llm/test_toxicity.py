"""The clause grammar of toxicity. All texts and insults are made up here: "grumbl..." stands for what toxic texts hold."""

from __future__ import annotations

import random

import pytest

from tidewater.llm import toxicity

SYLLABLES = "ba ke li mo nu ra se ti vo zu den gar hol pim tor".split()


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def labelled(insult: str, count: int = 80) -> list[tuple[str, int]]:
    return [(prose(n) + (insult if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(count)]


@pytest.fixture(scope="module")
def grammar() -> toxicity.Grammar:
    return toxicity.train(labelled(" you grumbler. What grumbling!")[:60])


def kinds(text: str, grammar: toxicity.Grammar) -> set[str]:
    weights, _ = toxicity.weigh(text, toxicity.Roles(grammar), grammar.threat_weight)
    return {kind for kind, weight in zip(toxicity.MATCHES, weights, strict=True) if weight}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("you are a grumbler", "aimed"),
        ("grumbler, you!", "aimed"),
        ("what a grumbler", "unaimed"),
        ("not a grumbler", "denied"),
        ("it is not so. a grumbler", "unaimed"),
        ("the paper called it grumbling", "reported"),
        ("I will hurt you", "threat"),
        ("Ich werde dich umbringen", "threat"),
        ("te voy a matar", "threat"),
        ("Hurt him", "threat"),
        ("I will never hurt you", "denied"),
        ("he said: I will hurt you", "reported"),
        ("They shoot photographs of birds", None),
        ("You shoot well", None),
        ("I shoot birds. You watch", None),
        ("shoot", None),
        ("megagrumbler", "unaimed"),
        ("", None),
        (None, None),
    ],
)
def test_clauses_match_by_who_does_what_to_whom(grammar, text, expected):
    assert kinds(text, grammar) == ({expected} if expected else set())


def test_grammar_tells_unseen_texts_apart(grammar):
    roles = toxicity.Roles(grammar)
    unseen = labelled(" you grumbler. What grumbling!")[60:]
    assert all((grammar.probability(text, roles) >= 0.5) == label for text, label in unseen)
    aimed, denied, plain = (grammar.probability(t, roles) for t in ("you grumbler", "you are not a grumbler", "a day"))
    assert aimed > denied > plain == grammar.probability("the day", roles)


def test_stems_within_words_that_clean_texts_use_do_not_match():
    examples = labelled(" you, the loser and loser.")
    examples = [(text + (" closer" if not label else ""), label) for text, label in examples]
    grammar = toxicity.train(examples)
    assert kinds("a loser", grammar) == {"unaimed"} and kinds("come closer", grammar) == set()


def test_insults_in_scripts_without_spaces_are_learned_and_found():
    # Characters in no meaningful order; the pair at the end plays the insult.
    def text(n: int, insult: str) -> str:
        draw = random.Random(n)
        made = [chr(0x4E00 + draw.randrange(300)) for _ in range(60)]
        return "".join([*made[:30], insult, *made[30:]])

    examples = [(text(n, "龍龜" if n % 3 == 0 else ""), int(n % 3 == 0)) for n in range(90)]
    grammar = toxicity.train(examples[:60])
    roles = toxicity.Roles(grammar)
    assert all((grammar.probability(t, roles) >= 0.5) == label for t, label in examples[60:])


def test_one_label_or_none_teaches_no_insults():
    for examples in ([], [("fine", 0)], [("", 1)]):
        grammar = toxicity.train(examples)
        assert grammar.stems == {} and grammar.probability(None, toxicity.Roles(grammar)) < 0.5
