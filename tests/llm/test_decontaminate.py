"""Benchmark passages: the scan against a plain search for every window."""

import random
import re

import pytest

from hostlens.llm import decontaminate


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start:start + size] == own[at:at + size]:
                    hit.update(range(start, start + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that windows overlap, repeat and nearly match."""
    draw = random.Random(3)

    def text(n):
        return " ".join(draw.choice(["a", "B", "b", "É", "é", "c1", "d-d", "K"]) for _ in range(n))

    items = [(1, text(14)), (2, text(10)), (3, "b, B;  c1"), (12, "é K"), (5, ""), (6, None), (7, "..."), (8, text(30))]
    docs = [(i, text(draw.randint(0, 60))) for i in range(60)]
    size = decontaminate.PIECE
    docs += [(300 + i, f"?{text(size + i)}, {items[1][1]} {text(size)}") for i in range(-12, 3)]
    docs += [(400, text(size)), (401, text(2 * size)), (402, "w" * 100_000 + " b b C1")]
    docs += [(100 + i, f"{text(7)} {item or ''} {text(5)}") for i, item in items] + [(200, None), (201, "?!"), (None, "b b c1")]
    return items, docs


def test_matches_a_plain_search(spark, documents, rows):
    items, docs = rows
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(documents(docs + docs[:5]), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: _expected(t, items) for i, t in docs}
    assert len(found) == len(docs)


def test_several_passes_and_removal(spark, documents, rows, monkeypatch):
    items, docs = rows
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = sorted(str(i) for i, text in docs if not _expected(text, items)[1])
    monkeypatch.setattr(decontaminate, "BROADCAST_WORDS", 20)
    kept = decontaminate.remove_contaminated(documents(docs), benchmark)
    assert kept.columns == ["doc_id", "text", "words", "score"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == clean


def test_empty_tables(spark, documents, rows):
    items, docs = rows
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.remove_contaminated(documents(docs), nothing).count() == len(docs)
    assert decontaminate.contamination(documents([]), spark.createDataFrame(items, nothing.schema)).count() == 0
