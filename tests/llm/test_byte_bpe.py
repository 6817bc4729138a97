"""Encoding against the tiktoken library, round trips, and counts kept through edits."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from hostlens.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of words, marks, all kinds of white space and rare letters."""
    draw = random.Random(1)
    parts = ["word", " the", "'s", "'S", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "ß", "٣", "9", "½",
             "!", "…", "😀", "\x00", "Ġ", "▁", "|", "<unk>", "ſ", "Ⅷ", "﻿"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(1500)]
    return [*texts, "a" * 50_000, " " * 3000, None, ""]


def test_ids_and_round_trip(spark, documents, ranks, texts):
    model = byte_bpe.ByteBpe(ranks)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                 mergeable_ranks={token: rank for rank, token in enumerate(model.tokens)})
    encoded = documents(list(enumerate(texts))).select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    for row in encoded.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("raw")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert bytes(row.raw) == text.encode()
    both = documents(list(enumerate(texts))).select(byte_bpe.round_trip("text", ranks).alias("own"), "text")
    assert both.filter("own.decoded <> encode(coalesce(text, ''), 'UTF-8')").count() == 0


def test_counts_follow_edits(spark, ranks, texts):
    """Every edited text is counted as if it were encoded anew."""
    draw, model, rows = random.Random(2), byte_bpe.ByteBpe(ranks), []
    for at, text in enumerate(texts * 2):
        own, edits, expected, end = text or "", [], text or "", 0
        for start in sorted(draw.sample(range(len(own) + 1), min(len(own), draw.randint(0, 3)))):
            if start >= end:
                end = start + draw.randint(0, min(9, len(own) - start))
                edits.append((start, end - start, draw.choice(["", " new ", "'s", "\n", " "]) * draw.randint(1, 40)))
        for start, length, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[start + length:]
        draw.shuffle(edits)
        rows.append((at, text, [*edits, (0, len(own) + 1, "beyond the end"), None], len(next(model.encode([expected])))))
    table = (spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}, expected long")
             .withColumn("tree", token_counts.count("text", ranks)))
    after = table.select("expected", token_counts.recount("text", "tree", "edits", ranks).alias("after"))
    assert after.filter("after.n_tokens <> expected OR after.refused <> 2").count() == 0
    assert after.select(token_counts.total(F.col("after.tree")) == F.col("expected")).distinct().count() == 1
    together = table.select(token_counts.count_through("text", "edits", ranks).alias("own"), token_counts.total(F.col("tree")).alias("before"),
                            token_counts.recount("text", "tree", "edits", ranks).alias("after"))
    assert together.filter("own.before = before AND own.after = after").count() == table.count()


def test_edits_encode_only_their_surroundings(ranks):
    model = byte_bpe.ByteBpe(ranks)
    text = "some words in a row, " * 20_000
    tree = token_counts.build(*next(model.counted([text])))
    edited, encoded = token_counts.edit(model, text, tree, 200_000, 5, "other")
    assert tree[-1]["tokens"][0] == len(next(model.encode([edited])))
    assert encoded < 1000


def test_texts_without_spaces_are_not_kept(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN", 1 << 20)
    bpe = byte_bpe.ByteBpe(ranks)
    texts = [f"{n}" + "\u6587\u5b57" * 2000 for n in range(1200)]
    sizes = [len(ids) for ids in bpe.encode(texts)]
    assert len(sizes) == 1200 and min(sizes) > 2000
    # What is left is one group of texts encoded together, at most, beyond the bound.
    assert sum(map(len, bpe._known.values())) < (1 << 20) + byte_bpe.TOGETHER * max(sizes) * 4
