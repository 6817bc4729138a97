"""Allowing and blocking web addresses by rules, and by gradient-boosted trees where no rule fits.

A rule names a host and the start of a path.  It fits that host and all its
subdomains; of several that fit, the longest decides.  Addresses that a rule
judges are also the labelled examples of a classifier, which judges the others by
their form: lengths, depth, share of digits, entropy, parameters and the share of
blocked examples under their host's last label.

Host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
lower-cased; path: from there up to ``?``, ``#`` or the end.  NULL and addresses
without ``://`` have neither, and no rule fits them.  Where the examples do not
show both verdicts, the one they show is given, and ``allow`` without any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.materialize import materialize

ALLOW, BLOCK = "allow", "block"

#: Examples the classifier learns from, at most about so many; its trees and their depth.
EXAMPLES = 20_000
TREES, DEPTH = 10, 3

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "path_length", "host_labels", "depth", "digits", "hyphens", "parameters",
            "entropy", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """A verdict for ``where``: a host, then a path that starts with ``/``."""
    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, start = self.where.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of the column ``url``."""
    part = lambda at: F.coalesce(F.regexp_extract("url", _PARTS, at), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                             "path": part(2)})


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and its ``verdict``, or NULL, to rows with ``host`` and ``path``."""
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.where).alias("rule"),
                                                                       F.lit(rule.verdict).alias("verdict")))
               for rule in sorted(rules, key=lambda rule: -len(rule.where))]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return urls.withColumn("__fitting", F.coalesce(*fitting, none)).select(
        *urls.columns, "__fitting.rule", "__fitting.verdict")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features, but for the suffix statistics, and the ``suffix`` these are kept by."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    share = lambda char: (length - F.length(F.replace(url, char, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, char: total - F.when(char == "", 0.0).otherwise(share(char) * F.log2(share(char))))
    return urls.withColumns({
        "url_length": length.cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "host_labels": _count(F.col("host"), r"\."),
        "depth": _count(F.col("path"), "/[^/]"), "digits": _count(url, "[0-9]") / F.greatest(length, F.lit(1)),
        "hyphens": _count(F.col("host"), "-"), "parameters": _count(url, r"[?&][^=&#]+="),
        "entropy": F.when(length > 0, entropy).otherwise(0.0), "suffix": F.substring_index("host", ".", -1)})


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; ``rule`` is NULL where the classifier decides."""
    urls = with_features(with_rule(with_parts(pages.select("page_id", "url")), rules))
    judged = urls.filter("rule IS NOT NULL")
    share = min(1.0, EXAMPLES / max(1, judged.count()))
    examples = materialize(judged.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < int(share * 1_000_000))
                           .withColumn("label", (F.col("verdict") == BLOCK).cast("double")))
    # At most one row for each example, so small enough to broadcast.
    suffixes = examples.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    known = lambda rows: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.join(F.broadcast(suffixes), "suffix", "left").fillna(0.5, ["suffix_blocked"]))
    shown = [row["verdict"] for row in examples.select("verdict").distinct().collect()]
    if len(shown) == 2:
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=0, checkpointInterval=-1).fit(
            known(examples).select("features", "label"))
        guessed = model.transform(known(urls))
        guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    else:
        guessed, guess = urls, F.lit(shown[0] if shown else ALLOW)
    return guessed.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
