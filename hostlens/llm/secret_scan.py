"""Finding passwords, keys and tokens in texts, by patterns and by a conditional random field.

*Patterns.*  Three kinds of secret have a fixed form: a value assigned to a name such as
``password`` (``assign``), a cloud access key (``access``) and a long hexadecimal number
(``hex``).  Their matches are always reported.

*Model.*  A linear-chain conditional random field finds further ones, kind ``model``, such
as keys that are shorter or introduced by other words.  It tags the tokens of a text as
secret *begin*, *inside* or *outside* by their shape, the words and signs beside them and
features of the whole text.  A secret begins at a run of letters and digits that holds
both, and ends at white space at the latest.  Everything else is outside in any case, so
the chain falls into independent parts, one for each stretch without white space that
holds such a run; each is decoded by Viterbi's algorithm.

*Training.*  The values that the patterns find in at most about ``TRAINING_DOCUMENTS``
documents, drawn by hash, are the examples; the features do not show whether a pattern
matched.  At most ``TRAINING_CHAINS`` chains train the model, by stochastic gradients of
their log-likelihood.  Without any secret among them the model finds none.

Places are counted in characters from 0, the end exclusive.  NULL texts count as empty.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 16_000
TRAINING_CHAINS = 6_000

PATTERNS = ("assign", "access", "hex")
MODEL = "model"
KINDS = (*PATTERNS, MODEL)

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN_LEAST = 6
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_LEAST = 24
_HEX = re.compile("[0-9a-f]{%d,}" % _HEX_LEAST)
#: Hexadecimal digits become one byte, so that a long run of them can be searched as text.
_HEX_MASK = bytes(1 if chr(byte) in "0123456789abcdef" else 0 for byte in range(256))

_DIGIT = re.compile("[0-9]")
_STRETCH_END = re.compile(r"\s|\Z")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^\W0-9A-Za-z_]+|\S")
_CAN_BEGIN = re.compile(r"(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{4,}")
_LAST_WORD = re.compile(r"([^\W\d]+)[^\w\n]*\Z")
#: Characters before a token in which the word that introduces it is sought.
_WORD_REACH = 24
#: Longer stretches are cut, so that a text without white space is many short chains.
STRETCH = 512

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 12
EPOCHS, RATE, DECAY = 8, 0.2, 1e-5
_NEVER = -1e9

SPAN = "struct<kind:string,start:int,end:int>"
CHAIN = "struct<features:array<array<int>>,begins:array<boolean>,tags:array<int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_ARROW_CHAINS = pa.list_(pa.struct([("features", pa.list_(pa.list_(pa.int32()))), ("begins", pa.list_(pa.bool_())),
                                    ("tags", pa.list_(pa.int32()))]))


class Matches:
    """``start, kind, end, value start`` of every match of a pattern in a text, in order."""

    def __init__(self, text: str):
        found = []
        lowered = text.lower()
        if any(name in lowered for name in _ASSIGN_NAMES):
            found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= _ASSIGN_LEAST]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
        if b"\1" * _HEX_LEAST in text.encode("utf-8", "surrogatepass").translate(_HEX_MASK):
            found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
        self.all = sorted(found)
        self._reach = list(accumulate((match[2] for match in self.all), max))

    def near(self, start: int, end: int) -> list[tuple[int, int, int, int]]:
        """The matches that overlap a part of the text."""
        at, found = bisect_left(self.all, (end,)), []
        while at and self._reach[at - 1] > start:
            at -= 1
            if self.all[at][2] > start:
                found.append(self.all[at])
        return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Stretches without white space in which a secret can begin."""
    end = 0
    while digit := _DIGIT.search(text, end):
        start = digit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = min(_STRETCH_END.search(text, digit.start()).start(), start + STRETCH)
        if _CAN_BEGIN.search(text, start, end):
            yield start, end


def _size(number: int) -> int:
    """The magnitude of a number, in powers of two."""
    return number.bit_length()


def file_features(text: str) -> list[str]:
    """How much a text looks like code or settings."""
    signs = sum(map(text.count, "=:;{}"))
    return [f"file signs {_size(1000 * signs // (len(text) + 1))}", f"file length {_size(len(text)) // 3}"]


def _shape(token: str) -> list[str]:
    """Names of what a token looks like."""
    kinds = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "0", token)))
    letters = re.sub("[0-9]", "", token.lower())
    return [f"length {_size(len(token))}", f"classes {''.join(sorted(set(kinds)))}", f"changes {_size(len(kinds))}",
            f"varied {_size(len(set(token)))}", f"hex {not letters.strip('abcdef')}"]


def _words_around(text: str, token: re.Match) -> list[str]:
    start, end = token.span()
    word = _LAST_WORD.search(text, max(0, start - _WORD_REACH), start)
    return [f"after {text[max(0, start - 1):start]}", f"before {text[end:end + 1]}",
            f"word {word[1].lower() if word else ''}", f"set {bool(re.search('[:=]', text[max(0, start - 4):start]))}"]


def chain(text: str, start: int, end: int, of_file: list[str]) -> tuple[list[tuple[int, int]], list[list[int]], list[bool]]:
    """The tokens of a stretch, the features of each, and whether a secret can begin there."""
    places, features, begins = [], [], []
    for token in _TOKEN.finditer(text, start, end):
        own = [*_shape(token[0]), *_words_around(text, token), *of_file]
        places.append(token.span())
        features.append([crc32(name.encode("utf-8", "surrogatepass")) % FEATURES for name in own])
        begins.append(bool(_CAN_BEGIN.fullmatch(token[0])))
    return places, features, begins


class Model:
    """Weights of a linear chain: one for each feature and tag, and one for each pair of neighbouring tags."""

    def __init__(self):
        self.weights = [[0.0] * FEATURES for _ in range(3)]
        self.steps = [[0.0] * 3 for _ in range(3)]
        # Nothing is inside a secret that has not begun.
        self.steps[OUTSIDE][INSIDE] = _NEVER

    def scores(self, features: list[list[int]], begins: list[bool]) -> list[list[float]]:
        return [[sum(map(own.__getitem__, names)) if tag != BEGIN or can_begin else _NEVER for tag, own in enumerate(self.weights)]
                for names, can_begin in zip(features, begins)]

    def decode(self, features: list[list[int]], begins: list[bool]) -> list[int]:
        """The likeliest tags, outside among equals."""
        best, back = [0.0, _NEVER, _NEVER], []
        for own in self.scores(features, begins):
            came = [max(range(3), key=lambda tag: best[tag] + self.steps[tag][to]) for to in range(3)]
            best = [best[came[to]] + self.steps[came[to]][to] + own[to] for to in range(3)]
            back.append(came)
        tag, tags = max(range(3), key=best.__getitem__), []
        for came in reversed(back):
            tags.append(tag)
            tag = came[tag]
        return tags[::-1]

    def learn(self, features: list[list[int]], begins: list[bool], tags: list[int], rate: float) -> None:
        """One step towards a higher likelihood of the tags."""
        scores = self.scores(features, begins)
        ahead, behind = [[0.0, _NEVER, _NEVER]], [[0.0] * 3]
        for own in scores:
            ahead.append([_log_sum([ahead[-1][tag] + self.steps[tag][to] for tag in range(3)]) + own[to] for to in range(3)])
        for own in reversed(scores):
            behind.append([_log_sum([self.steps[tag][to] + own[to] + behind[-1][to] for to in range(3)]) for tag in range(3)])
        behind.reverse()
        total, before = _log_sum(ahead[-1]), OUTSIDE
        for at, (names, own, tag) in enumerate(zip(features, scores, tags)):
            for to in range(3):
                change = rate * ((to == tag) - math.exp(min(0.0, ahead[at + 1][to] + behind[at + 1][to] - total)))
                for name in names:
                    self.weights[to][name] += change - rate * DECAY * self.weights[to][name]
            pairs = [[ahead[at][one] + self.steps[one][to] + own[to] + behind[at + 1][to] - total for to in range(3)] for one in range(3)]
            for one in range(3):
                for to in range(3):
                    if self.steps[one][to] > _NEVER:
                        self.steps[one][to] += rate * ((one, to) == (before, tag)) - rate * math.exp(min(0.0, pairs[one][to]))
            before = tag


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most + math.log(sum(math.exp(value - most) for value in values))


def _tags(places: list[tuple[int, int]], begins: list[bool], found: list[tuple[int, int, int, int]]) -> list[int]:
    """The tags that the patterns give; a secret begins at its first token that can begin one."""
    tags = []
    for (start, end), can_begin in zip(places, begins):
        holder = next((match for match in found if match[3] <= start and end <= match[2]), None)
        goes_on = bool(tags) and tags[-1] != OUTSIDE and holder is not None and holder[3] <= places[len(tags) - 1][0]
        tags.append(INSIDE if goes_on else BEGIN if holder and can_begin else OUTSIDE)
    return tags


def _examples(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        text = text or ""
        found, of_file, own = Matches(text), file_features(text), []
        for start, end in stretches(text):
            places, features, begins = chain(text, start, end, of_file)
            own.append({"features": features, "begins": begins, "tags": _tags(places, begins, found.near(start, end))})
        rows.append(own)
    return pa.array(rows, _ARROW_CHAINS)


def train(documents: DataFrame) -> Model:
    """A model of the secrets that the patterns find in a sample of the documents."""
    share = TRAINING_DOCUMENTS / max(1, documents.count())
    sample = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    # Chains with a secret come first, as they are few; the rest is drawn by hash.
    one = F.col("one")
    chains = (sample.select(F.explode(F.arrow_udf(_examples, f"array<{CHAIN}>")("text")).alias("one"))
              .orderBy(~F.array_contains(one["tags"], BEGIN), F.xxhash64(one["features"])).limit(TRAINING_CHAINS)
              .select("one.*").collect())
    model, draw = Model(), random.Random(0)
    for epoch in range(EPOCHS):
        draw.shuffle(chains)
        for row in chains:
            model.learn(*row, RATE / (1 + epoch))
    return model


def find(text: str, model: Model) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret, by start and then kind."""
    found = Matches(text)
    spans = [(start, kind, end) for start, kind, end, _ in found.all]
    of_file = None
    for start, end in stretches(text):
        of_file = of_file or file_features(text)
        places, features, begins = chain(text, start, end, of_file)
        tags = model.decode(features, begins)
        for at, tag in enumerate(tags):
            if tag == BEGIN:
                last = at
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                if not found.near(places[at][0], places[last][1]):
                    spans.append((places[at][0], KINDS.index(MODEL), places[last][1]))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def secrets(text: Column | str, model: Model) -> Column:
    """The secrets of a text column, as an array of ``SPAN``."""
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find(text.as_py() or "", model)] for text in texts],
                        _ARROW_SPANS)

    return F.arrow_udf(found, f"array<{SPAN}>")(text)
