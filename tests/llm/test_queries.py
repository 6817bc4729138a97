"""Queries and the pipeline over whole tables with nulls and repeated rows, against plain Python."""

import os
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import tiktoken

import corpus_pipeline
from hostlens.llm import byte_bpe, queries

WINDOW = 10


def _words(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in queries.table(spark, folder, "documents").collect()}


@pytest.fixture(scope="module")
def labels(spark, folder):
    return {r.doc_id: r for r in queries.table(spark, folder, "labels").collect()}


@pytest.fixture(scope="module")
def encoder():
    tokens = byte_bpe.ByteBpe(queries.vocabulary()).tokens
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                             mergeable_ranks={token: rank for rank, token in enumerate(tokens)})


@pytest.fixture(scope="module")
def passages(spark, folder, texts):
    """The number of words and of words hit, and the items found, of each document."""
    windows = defaultdict(set)
    for item in queries.table(spark, folder, "benchmark").collect():
        own = _words(item.text)
        for at in range(max(1, len(own) - WINDOW + 1) if own else 0):
            windows[tuple(own[at:at + WINDOW])].add(str(item.item_id))
    found = {}
    for doc_id, text in texts.items():
        words, hit, items = _words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= own
        found[doc_id] = len(words), len(hit), sorted(items)
    return found


def test_token_digests(spark, folder, texts, encoder):
    got = {r.doc_id: tuple(r)[1:4] for r in queries.encode_documents(spark, folder).collect()}
    digest = lambda data: sha256(data).hexdigest()
    expected = {}
    for doc_id, text in texts.items():
        ids = encoder.encode_ordinary(text or "")
        expected[doc_id] = len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())
    assert got == expected


def test_benchmark_passages(spark, folder, passages):
    rows = queries.find_benchmark_passages(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {
        doc_id: (words, hit, len(items), sha256(",".join(items).encode()).hexdigest(), hit > 0)
        for doc_id, (words, hit, items) in passages.items()}
    assert len(rows) == len(passages) and any(r.contaminated for r in rows)


@pytest.mark.parametrize("query, label, folds, fold, limit", [
    (queries.score_quality, "quality", 4, 2, 0.7), (queries.score_toxicity, "toxic", 5, 0, 0.5)])
def test_held_out_labels_are_predicted(spark, folder, texts, labels, query, label, folds, fold, limit):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= limit) for r in rows)
    judged = [(r.predicted, labels[r.doc_id][label]) for r in rows
              if r.held_out and r.doc_id in labels and labels[r.doc_id][label] is not None]
    assert len(judged) > 50 and sum(a == b for a, b in judged) >= 0.9 * len(judged)


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, folder, texts, labels, passages, encoder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id: list(r.token_ids) for r in rows}
    assert len(rows) == len(kept) and all(r.exact and r.n_tokens == len(r.token_ids) for r in rows)
    assert all(encoder.decode_bytes(ids) == (texts[doc_id] or "").encode() for doc_id, ids in kept.items())
    assert not any(passages[doc_id][1] for doc_id in kept)
    wordings = [" ".join(re.findall(r"\w+", texts[doc_id].lower())) for doc_id in kept if texts[doc_id]]
    wordings = [wording for wording in wordings if wording]
    assert len(wordings) == len(set(wordings))

    marked = lambda doc_id, quality, toxic: doc_id in labels and tuple(labels[doc_id])[1:] == (quality, toxic)
    good = {doc_id for doc_id in texts if marked(doc_id, 1, 0) and not passages[doc_id][1]}
    groups = {r.doc_id: r.class_id for r in queries.group_near_duplicates(spark, folder).collect()}
    of = lambda ids: {groups[doc_id] for doc_id in ids}
    assert len(of(good) & of(kept)) >= 0.9 * len(of(good))
    assert sum(marked(doc_id, 1, 1) or marked(doc_id, 0, 0) for doc_id in kept) <= 0.1 * len(kept)
