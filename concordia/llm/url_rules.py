"""Judge web addresses: by given rules, else by rules mined from judged addresses.

An address is a basket of tokens: the labels of its host, the parts of its
path, the names in its query.  Frequent combinations of tokens that nearly
always come with one verdict become rules.  To apply them, an index leads from
each token to the rules that need it; a rule fits a basket that holds as many
of its tokens as the rule has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Mining:
    """``support``: share of the judged addresses that must show a combination.

    ``confidence``: share of those that must have the verdict.
    """

    support: float = 0.01
    confidence: float = 0.8


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host with A to Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def tokens(url: Column, host: Column, path: Column) -> Column:
    """An address's distinct tokens, each with a mark for where it stands."""
    query = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("(?:^|&)([^=&]+)"), 1)

    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))

    parts = F.concat(marked("host ", F.split(host, r"\.")), marked("path ", F.split(path, "/")), marked("query ", query))
    return F.array_distinct(F.coalesce(parts, F.array().cast("array<string>")))


def given_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest of the rules that fit, as a struct with ``rule`` and ``verdict``; NULL if none fits."""
    found = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def mine_rules(judged: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Rules from rows of ``tokens`` and ``verdict``: columns ``needs``, ``verdict``, ``confidence`` and ``support``.

    A rule is left out if one with fewer of its tokens is as sure of the same
    verdict.  No rows give no rules.
    """
    labels = [f"verdict {v}" for v in VERDICTS]
    baskets = judged.select(F.array_append("tokens", F.concat(F.lit("verdict "), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=mining.support, minConfidence=mining.confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent")[0].isin(labels) & ~F.arrays_overlap("antecedent", F.array(*map(F.lit, labels))))
    rules = saved(
        rules.select(
            F.array_sort("antecedent").alias("needs"), F.substring(F.col("consequent")[0], len("verdict ") + 1, 100).alias("verdict"), "confidence", "support"
        ),
        "url-rules",
    )
    # A longer rule holds every token of the shorter one, so the two meet at the shorter one's first token.
    short = rules.select(F.col("needs")[0].alias("token"), F.col("needs").alias("fewer"), "verdict", F.col("confidence").alias("surer"))
    long = rules.select("needs", "verdict", "confidence", F.explode("needs").alias("token")).join(short, ["token", "verdict"])
    inside = (F.size("fewer") < F.size("needs")) & (F.size(F.array_except("fewer", "needs")) == 0) & (F.col("surer") >= F.col("confidence"))
    return rules.join(long.filter(inside).select("needs", "verdict").distinct(), ["needs", "verdict"], "left_anti")


def apply_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest fitting rule for each distinct ``tokens`` that some rule fits.

    Of equally sure rules the one with more support decides, then ``block``.
    """
    index = rules.select(
        F.explode("needs").alias("token"), F.xxhash64("needs", "verdict").alias("rule"), F.size("needs").alias("size"),
        F.struct("confidence", "support", "verdict").alias("says"),
    )
    met = baskets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    fits = met.groupBy("tokens", "rule", "size", "says").count().filter(F.col("count") == F.col("size"))
    return fits.groupBy("tokens").agg(F.max("says").getField("verdict").alias("mined"))


def judge(pages: DataFrame, rules: Sequence[HostRule], mining: Mining = Mining(), otherwise: str = "allow") -> DataFrame:
    """A verdict for each row of ``pages`` (``page_id``, ``url``).

    The longest given rule that fits decides.  Its verdicts are also the
    examples from which further rules are mined; these judge the other
    addresses, and ``otherwise`` is the verdict where none of them fits.  NULL
    addresses and those without ``://`` have an empty host and path.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row for each
    input row; an empty table gives an empty one.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"))
    parts = parts.withColumn("given", given_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("tokens", tokens(F.col("url"), F.col("host"), F.col("path")))
    mined = mine_rules(parts.filter("given is not null").select("tokens", F.col("given.verdict").alias("verdict")), mining)

    # Tokens that no rule needs are dropped, which leaves few different baskets.
    known = mined.select(F.explode("needs").alias("token")).distinct()
    open_urls = parts.filter("given is null").select("url", "tokens").distinct()
    useful = open_urls.select("url", F.explode("tokens").alias("token")).join(known, "token")
    baskets = saved(useful.groupBy("url").agg(F.array_sort(F.collect_set("token")).alias("tokens")), "url-baskets")
    verdicts = baskets.join(apply_rules(baskets, mined), "tokens").select("url", "mined")
    return parts.join(verdicts, "url", "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", "mined", F.lit(otherwise)).alias("verdict")
    )
