"""Secrets found by patterns and by the model; all credentials are made up for the test."""

import itertools
import random
import re

from hostlens.llm import secret_scan as s

PATTERNS = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
LETTERS = "abcdef0123456789"


def _plain(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or "", re.A | (re.I if kind == "assign" else 0)):
            if len(m[group]) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _key(draw, length):
    return "".join(draw.choices(LETTERS + "xyzQRS", k=length))


def test_pattern_matches_are_those_of_plain_patterns():
    draw = random.Random(1)
    pieces = ["password", "Token", "ſecret", "toKen", "api_key", "APIKEY", "=", ": ", "'", '"', " ", "\t", "AKIA", "AKIAAKIA", "é", "🙂",
              "0123456789abcdef", "deadbeef", "ABCDEFGHIJKLMNOP", "x", "-._", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(30)))
        assert [(s.KINDS[kind], start, end) for start, kind, end, _ in s.Matches(text).all] == _plain(text), text


def test_decoding_finds_the_best_tags():
    draw = random.Random(2)
    model = s.Model()
    for tag in range(3):
        model.weights[tag][:4] = [draw.uniform(-2, 2) for _ in range(4)]
        for to in range(3):
            model.steps[tag][to] += draw.uniform(-2, 2)
    for _ in range(50):
        size = draw.randrange(1, 7)
        features, begins = [[draw.randrange(4), draw.randrange(4)] for _ in range(size)], [draw.random() < 0.7 for _ in range(size)]
        scores = model.scores(features, begins)

        def score(tags):
            return sum(own[tag] for own, tag in zip(scores, tags)) + sum(
                model.steps[one][other] for one, other in zip((s.OUTSIDE, *tags), tags))

        best = max(itertools.product(range(3), repeat=size), key=score)
        assert model.decode(features, begins) == list(best)
        # Learning makes the tags likelier that it is shown.
        other = [s.OUTSIDE] * size
        before = score(other) - score(best)
        for _ in range(20):
            model.learn(features, begins, other, 0.2)
        scores = model.scores(features, begins)
        assert best == tuple(other) or score(other) - score(best) > before


def test_model_finds_keys_that_no_pattern_matches(spark, documents):
    draw = random.Random(4)
    texts = [f"We set token = \"{_key(draw, 30)}-{_key(draw, 12)}\" for room b{n}4 and mail{n % 9}x." for n in range(150)]
    texts += [f"Ask user{n} in hall{n}b about part v{n}c2 or file{n}.txt." for n in range(300)]
    model = s.train(documents(list(enumerate(texts))))
    key = f"{_key(draw, 20)}7-{_key(draw, 12)}"
    text = f"🙂 The bearer = \"{key}\" opens hall77b."
    start = text.index(key)
    assert s.find(text, model) == [("model", start, start + len(key))]
    assert s.find("Ask user4711 in hall12b about part v77c2.", model) == []

    odd = [(1, None), (2, ""), (3, text), (4, "password=short"), (5, "a1" * 100_000), (6, "x9 " * 50_000 + "secret: hunter2hunter2")]
    rows = {r.doc_id: [tuple(span) for span in r.found] for r in documents(odd).select("doc_id", s.secrets("text", model).alias("found")).collect()}
    assert rows[1] == rows[2] == rows[4] == []
    assert rows[3] == [("model", start, start + len(key))]
    assert ("assign", 150_000, 150_022) in rows[6]


def test_without_examples_only_patterns_count(documents):
    model = s.train(documents([]))
    assert s.find("bearer = 9a8b7c6d5e4f3a2b", model) == []
    assert s.find("passwd: 9a8b7c6d5e4f3a2b", model) == [("assign", 0, 24)]
