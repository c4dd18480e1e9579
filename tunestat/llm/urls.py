"""Which addresses to crawl or keep: host rules first, then a model of letter runs.

Rules allow or block a host with its subdomains below a path; the longest rule
that fits decides. All other addresses are judged by a logistic regression on
hashed character n-grams of host and path, which learns from a small table of
labelled addresses. Addresses are judged by Spark's own functions alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    blocks: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> Column:
    """``host, path`` of an address: what follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased, then
    up to ``?`` or ``#``. Both are empty if the address is null or has no ``://``.
    """
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return F.struct(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER).alias("host"),
                    F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``text, blocks`` of the longest rule that fits, or null."""
    none = F.lit(None).cast("struct<text: string, blocks: boolean>")

    def tried(rest: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        return F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.blocks).alias("blocks"))).otherwise(rest)

    return reduce(tried, sorted(rules, key=lambda r: (len(r.text), r.text)), none)


def letter_runs(text: Column, size: int) -> Column:
    """All runs of ``size`` characters of a text between two line feeds, which mark its ends."""

    def runs(letters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(letters) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.array_join(F.slice(letters, at, size), ""))

    # The letters are an argument of the function, so that they are split once, not for every run.
    return F.transform(F.array(F.split(F.concat(F.lit("\n"), text, F.lit("\n")), "")), runs)[0]


def run_buckets(host: Column, path: Column, size: int, buckets: int) -> Column:
    """The distinct hash buckets of all n-grams of a host and a path."""
    runs = F.concat(letter_runs(host, size), letter_runs(path, size))
    return F.array_distinct(F.transform(runs, lambda run: F.pmod(F.xxhash64(run), F.lit(buckets)).cast("int")))


@dataclass(frozen=True)
class AddressModel:
    """Weights of the n-gram buckets of unwanted addresses."""

    size: int
    weights: list[float]
    intercept: float

    def score(self, host: Column, path: Column) -> Column:
        """The chance that an address is unwanted."""
        weights = F.lit(self.weights)
        found = run_buckets(host, path, self.size, len(self.weights))
        total = F.aggregate(found, F.lit(self.intercept), lambda done, bucket: done + F.get(weights, bucket))
        return 1 / (1 + F.exp(-total))


def learn_addresses(labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted", size: int = 4,
                    buckets: int = 4096) -> AddressModel | None:
    """A model of unwanted addresses from a small table of labelled ones (1 or true: unwanted).

    Rows without a label are left out. None if the rest does not hold both
    kinds; then no address is unwanted.
    """
    rows = (labelled.select(host_and_path(F.col(url_col)).alias("at"), F.col(label_col).cast("double").alias("label"))
            .where(F.col("label").isNotNull()))
    if rows.select("label").distinct().count() < 2:
        return None
    found = run_buckets(F.col("at.host"), F.col("at.path"), size, buckets)
    used = F.transform(F.array(found), lambda own: F.transform(
        F.sequence(F.lit(0), F.lit(buckets - 1)), lambda bucket: F.array_contains(own, bucket).cast("double")))[0]
    model = LogisticRegression(regParam=0.01).fit(rows.select(array_to_vector(used).alias("features"), "label"))
    return AddressModel(size, [float(w) for w in model.coefficients], float(model.intercept))


def judge_addresses(pages: DataFrame, model: AddressModel | None, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``row, host, path, rule, score, blocked``: every page with the verdict on its address.

    ``rule`` is the text of the rule that decided, or null; ``score`` is the
    model's chance that the address is unwanted, and 0.5 or more blocks it where
    no rule fits. A null address, or one without ``://``, has an empty host and
    path and is judged by the model. The input row is returned as one struct,
    so its column names cannot clash; repeated rows are all judged, and an
    empty table gives no rows.
    """
    parts = (pages.select(F.struct("*").alias("row"), host_and_path(F.col(url_col).cast("string")).alias("at"))
             .select("row", "at.host", "at.path"))
    host, path = F.col("host"), F.col("path")
    score = F.lit(0.0) if model is None else model.score(host, path)
    rule = matching_rule(host, path, rules)
    return (parts.select("row", "host", "path", rule.alias("rule"), score.alias("score"))
            .select("row", "host", "path", F.col("rule.text").alias("rule"), "score",
                    F.coalesce(F.col("rule.blocks"), F.col("score") >= 0.5).alias("blocked")))
