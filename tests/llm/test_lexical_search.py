"""Ranked search against a plain version that scores every document for every item."""

import collections
import math
import random
import re

from hostlens.llm import lexical_search as s

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERMS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _plain(documents, items, k):
    counts = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in documents]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    total, length = len(counts), sum(sum(own.values()) for _, own in counts)
    found = {}
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            m, score = 100 - 90 + 90 * sum(own.values()) * total // length, 0
            for term in set(_terms(text)) & set(own):
                df = sum(term in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10 ** 9 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found.update({(item_id, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)})
    return found


def _searched(df):
    rows = df.collect()
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(found) == len(rows)
    return found


def test_ranks_of_random_texts(spark, documents):
    draw = random.Random(3)
    words = ["Apfel", "apfel", "Straße", "STRASSE", "x", "42", "é", "É", *(f"w{n}" for n in range(60))]
    text = lambda most: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(most)))
    rows = [(n, text(80)) for n in range(600)] + [(1000 + n, "w1 w2 w3") for n in range(30)] + [(2000, None), (2001, ""), (2002, "?!")]
    items = [(n, text(25)) for n in range(40)] + [(50, None), (51, "nowhere"), (52, "w1 W1 w1")]
    benchmark = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, score string")
    assert _searched(s.search(documents(rows), benchmark, 10)) == _plain(rows, items, 10)


def test_slices_give_the_same_ranks(spark, documents, monkeypatch):
    rows = [(n, f"one {'two ' * (n % 5)} three{n % 7}") for n in range(50)]
    items = [(str(n), f"two three{n}") for n in range(9)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(s, "SLICE_TERMS", 12)
    assert _searched(s.search(documents(rows), benchmark, 3)) == _plain(rows, items, 3)


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert s.search(documents([]), benchmark, 3).collect() == []
    assert s.search(documents([(1, "one")]), benchmark.limit(0), 3).collect() == []


def test_shared_parts_add_up_to_the_items():
    draw = random.Random(5)
    items = [set(draw.sample(range(30), draw.randrange(12))) for _ in range(40)]
    pairs, left = s.share(items, 30)
    made = [{term} for term in range(30)]
    for one, other in pairs:
        assert not made[one] & made[other]
        made.append(made[one] | made[other])
    assert [set().union(*(made[part] for part in item)) for item in left] == items
    assert sum(map(len, left)) + len(pairs) < sum(map(len, items))
    order = [number for step in s.levels(pairs, 30) for number in step[0]]
    assert sorted(order) == list(range(30, 30 + len(pairs)))


def test_terms_of_a_long_text_are_whole(monkeypatch):
    monkeypatch.setattr(s, "PIECE", 7)
    text = "Äpfel und  Birnen, 123456789012 ß" * 5
    assert [term.decode() for piece in s.terms(text.encode()) for term in piece] == _terms(text)
