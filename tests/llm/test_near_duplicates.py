"""Near-duplicate classes against all pairs compared in plain Python."""

import random
import re
from collections import Counter

import pytest

from hostlens.llm import near_duplicates


def _bag(text):
    words = re.findall(r"\w+", (text or "").lower())
    size = min(5, len(words))
    return Counter(tuple(words[at:at + size]) for at in range(len(words) - size + 1)) if words else Counter()


def _classes(rows):
    """The smallest id reachable through pairs of similarity 0.8 or more."""
    bags = [(i, _bag(text)) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (i, a) in enumerate(bags):
        for j, b in bags[:at]:
            if a and b and (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in rows}


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a large group of copies and near copies, chains, passages shared by unlike texts."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(900)]

    def text(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    def changed(words, times):
        words = list(words)
        for at in draw.sample(range(len(words)), times):
            words[at] = draw.choice(vocabulary)
        return words

    base, passage = text(300), text(60)
    texts = [base] * 20 + [changed(base, draw.randint(1, 4)) for _ in range(60)]
    texts += [text(draw.randint(1, 40)) + passage + text(draw.randint(60, 90)) for _ in range(20)]
    chain = text(200)
    for _ in range(12):
        chain = changed(chain, 2)
        texts.append(chain)
    texts += [text(draw.randint(1, 80)) for _ in range(40)] + [["a"], ["A"], ["a", "b"], ["a"] * 50, ["a"] * 52, text(20000)]
    draw.shuffle(texts)
    rows = [(i, (" " if i % 2 else ", ").join(words)) for i, words in enumerate(texts)]
    return rows + [(1000, None), (1001, ""), (1002, "?!")]


def test_classes_match_all_pairs(spark, documents, rows):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents(rows)).collect()}
    assert found == _classes(rows)


def test_links_behind_unlike_texts(spark, documents):
    """Made-up texts on one template, unlike each other, have the smallest ids in the buckets of similar ones."""
    draw = random.Random(8)

    def text(n):
        return [f"w{draw.randrange(9000)}" for _ in range(n)]

    template = text(170)
    texts = [template + text(30) for _ in range(150)]
    for _ in range(60):
        own = text(30)
        texts += [template + own, template + own[:12] + text(18)]
    copied = template + text(30)
    for at in range(40):
        texts.append(copied[:4 * at] + text(1) + copied[4 * at + 1:])
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents(rows)).collect()}
    assert found == _classes(rows)


def test_one_of_each_class_stays(spark, documents, rows):
    expected = sorted(i for i, low in _classes(rows).items() if i == low)
    kept = near_duplicates.keep_one(documents([*rows, rows[0], rows[3], (None, "a"), (None, None)]))
    assert kept.columns == ["doc_id", "text", "words", "score"]
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == expected
    assert ids.count(None) == 2


def test_empty_table(spark, documents):
    assert near_duplicates.keep_one(documents([])).count() == 0
