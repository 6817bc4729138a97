"""Token counts that follow edits without encoding whole texts again.

A document keeps its counts as a segment tree over its pre-tokens.  A leaf
covers about ``LEAF`` neighbouring words and holds its number of characters and
of tokens; every level above holds the sums of ``FANOUT`` nodes below it, up
to one root.  An edit descends by character sums to the first leaf that it
touches.  From the start of the leaf before that one, the text is cut into
pre-tokens again until a cut falls on the start of an old leaf behind the
edit; from there on the old leaves hold as they are.  Only this region is
encoded, and only the sums above it change.

Where cutting may start or stop: a pre-token may depend on the character that
follows it (white space before a word keeps its last character for that word),
and never on anything before it.  So cutting from an old boundary repeats the
old cuts up to the edit, except for the pre-token next to it, which the leaf of
context covers; and two cuttings that meet at one place behind the edit agree
from there on.

Edits are ``(start, length, replacement)`` in characters of the text as it was
before any of them.  They apply in order of ``start``; one that overlaps an
earlier one, lies outside the text or holds a NULL is refused and counted in
``refused``.  NULL texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlens.llm.byte_bpe import ByteBpe, shared

LEAF = 12
FANOUT = 16

#: Levels from the leaves to the root, each with the characters and tokens of its nodes.
TREE = "array<struct<chars:array<int>,tokens:array<int>>>"
EDITS = "array<struct<start:int,length:int,replacement:string>>"
COUNTED = f"struct<n_tokens:bigint,n_chars_encoded:bigint,refused:int,tree:{TREE}>"

_ARROW_TREE = pa.list_(pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))
_ARROW_COUNTED = pa.struct([("n_tokens", pa.int64()), ("n_chars_encoded", pa.int64()), ("refused", pa.int32()),
                            ("tree", _ARROW_TREE)])

Tree = list[dict[str, list[int]]]


def _leaves(parts: list[str], counts: list[int], leaves: int) -> tuple[list[int], list[int]]:
    """Characters and tokens of parts of a text, dealt in order to this many leaves."""
    ends = np.arange(leaves + 1) * len(parts) // leaves
    sums = [np.cumsum([0, *sizes])[ends] for sizes in (map(len, parts), counts)]
    return np.diff(sums[0]).tolist(), np.diff(sums[1]).tolist()


def build(parts: list[str], counts: list[int]) -> Tree:
    """The segment tree of a text, given its chunks and their token counts."""
    chars, tokens = _leaves(parts, counts, max(1, -(-len(parts) // LEAF)))
    tree = [{"chars": chars, "tokens": tokens}]
    while len(tree[-1]["chars"]) > 1:
        tree.append({name: [sum(below[at:at + FANOUT]) for at in range(0, len(below), FANOUT)]
                     for name, below in tree[-1].items()})
    return tree


def _leaf_at(tree: Tree, position: int) -> tuple[int, int]:
    """The leaf that holds a character, or the last one, and where it starts."""
    node = start = 0
    for level in reversed(tree):
        chars, node = level["chars"], node * FANOUT
        last = min(node + FANOUT, len(chars)) - 1
        while node < last and start + chars[node] <= position:
            start += chars[node]
            node += 1
    return node, start


def edit(bpe: ByteBpe, text: str, tree: Tree, start: int, length: int, replacement: str) -> tuple[str, int]:
    """Apply one edit, updating ``tree`` in place; the new text and the characters encoded again."""
    new = text[:start] + replacement + text[start + length:]
    leaves = tree[0]["chars"]
    first, begin = _leaf_at(tree, start)
    if first:
        first -= 1
        begin -= leaves[first]
    # The next old boundary behind the edit, in places of the new text.
    grown = len(replacement) - length
    behind, boundary = first, begin + grown
    pre_tokens, at = [], begin
    for found in bpe.split.finditer(new, begin):
        while behind < len(leaves) and boundary < max(at, start + len(replacement)):
            boundary += leaves[behind]
            behind += 1
        if at == boundary and at >= start + len(replacement) and behind > first:
            break
        pre_tokens.append(found[0])
        at = found.end()
    else:
        behind = len(leaves)
    nodes = slice(first, behind)
    tree[0]["chars"][nodes], tree[0]["tokens"][nodes] = _leaves(
        pre_tokens, bpe.counts(pre_tokens), behind - first)
    for below, level in zip(tree, tree[1:]):
        nodes = slice(nodes.start // FANOUT, (nodes.stop - 1) // FANOUT + 1)
        for name, sums in level.items():
            sums[nodes] = [sum(below[name][node * FANOUT:(node + 1) * FANOUT])
                           for node in range(nodes.start, nodes.stop)]
    return new, at - begin


def _edited(bpe: ByteBpe, text: str, tree: Tree, edits: list[dict]) -> dict:
    accepted, end = [], 0
    for change in sorted((x for x in edits if x and None not in x.values()), key=lambda x: x["start"]):
        if end <= change["start"] and change["length"] >= 0 and change["start"] + change["length"] <= len(text):
            accepted.append(change)
            end = change["start"] + change["length"]
    encoded = 0
    for change in reversed(accepted):  # from the back, so that earlier places stay as they are
        text, chars = edit(bpe, text, tree, **change)
        encoded += chars
    return {"n_tokens": tree[-1]["tokens"][0], "n_chars_encoded": encoded, "refused": len(edits) - len(accepted),
            "tree": tree}


def count(text: Column | str, rank_file: bytes) -> Column:
    """The segment tree of a text column; ``total`` reads the number of tokens off it."""
    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        bpe = shared(rank_file)
        return pa.array([build(*own) for own in bpe.counted(texts.to_pylist())], _ARROW_TREE)

    # Spark repeats a deterministic function inside another that uses its result.
    return trees.asNondeterministic()(text)


def count_through(text: Column | str, edits: Column | str, rank_file: bytes) -> Column:
    """``before``, the tokens of a text, and ``after`` the edits as ``COUNTED``; its tree is built and edited in one pass."""
    @F.arrow_udf(f"struct<before:bigint,after:{COUNTED}>")
    def counted(texts: pa.Array, changes: pa.Array) -> pa.Array:
        bpe, rows, texts = shared(rank_file), [], texts.to_pylist()
        for text, own, change in zip(texts, bpe.counted(texts), changes):
            tree = build(*own)
            rows.append({"before": tree[-1]["tokens"][0], "after": _edited(bpe, text or "", tree, change.as_py() or [])})
        return pa.array(rows, pa.struct([("before", pa.int64()), ("after", _ARROW_COUNTED)]))

    return counted(text, edits)


def total(tree: Column | str) -> Column:
    """The number of tokens at the root of a tree."""
    return F.element_at(F.element_at(tree, -1)["tokens"], 1).cast("bigint")


def recount(text: Column | str, tree: Column | str, edits: Column | str, rank_file: bytes) -> Column:
    """Tokens after the edits, with the updated tree, as ``COUNTED``."""
    @F.arrow_udf(COUNTED)
    def counted(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        bpe = shared(rank_file)
        return pa.array([_edited(bpe, text.as_py() or "", own.as_py(), change.as_py() or [])
                         for text, own, change in zip(texts, trees, changes)], _ARROW_COUNTED)

    return counted(text, tree, edits)
