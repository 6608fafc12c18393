"""Allow or block web addresses by listed rules and by what such addresses
have in common.

Listed rules name a host and the beginning of a path. They label part of the
addresses; frequent-pattern mining then finds combinations of address tokens
that nearly always go with a label. Combinations with enough support and
confidence judge the addresses that no listed rule fits, found through an
index from a token to the combinations that hold it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.002, 0.8
#: The verdict where nothing speaks for another.
OTHERWISE = "allow"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text
    without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def tokens(url: Column) -> Column:
    """Distinct parts of an address: host labels, path segments and query
    names, with numbers masked."""
    host, path = F.split(F.col("host"), r"\."), F.split(F.col("path"), r"[/.]")
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "&")
    parts = F.concat(
        F.transform(host, lambda x: F.concat(F.lit("host:"), x)), F.transform(path, lambda x: F.concat(F.lit("path:"), x)),
        F.transform(query, lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1))),
    )
    parts = F.transform(parts, lambda x: F.regexp_replace(x, "[0-9]+", "0"))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: ~x.endswith(":"))))


def mine_rules(addresses: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(needed, verdict, confidence, support): token combinations that go with
    a label, from (tokens, label) rows; rows without a label count against."""
    label = F.when(F.col("label").isNotNull(), F.array(F.concat(F.lit("="), "label"))).otherwise(F.array())
    baskets = addresses.select(F.concat("tokens", label).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    return found.filter(
        F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("="))
    ).select(F.col("antecedent").alias("needed"), F.substring(F.col("consequent")[0], 2, 9).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """A row per row of `pages`: page_id, host, path, rule and verdict.

    `rule` is the longest listed rule that fits, null if none does; the verdict
    is that rule's, else that of the most confident mined combination, else
    "allow". A rule fits its host and all subdomains when the path begins with
    the rule's. Repeated rows are judged once each; other columns are ignored.
    """
    url = F.col("url").cast("string")
    host, path = address_parts(url)
    ordered = sorted(rules, key=lambda r: len(r.name), reverse=True)
    name, label = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(ordered):
        name = F.when(_fits(rule), rule.name).otherwise(name)
        label = F.when(_fits(rule), rule.verdict).otherwise(label)
    judged = cut_lineage(
        pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
        .select("page_id", "host", "path", name.alias("rule"), label.alias("label"), tokens(F.col("url")).alias("tokens"))
    )
    mined = cut_lineage(mine_rules(judged))
    # Addresses alike in all tokens are looked up once.
    kinds = judged.filter("label IS NULL").select("tokens").distinct()
    index = mined.withColumn("token", F.col("needed")[0])
    verdicts = kinds.withColumn("token", F.explode("tokens")).join(index, "token").filter(
        F.size(F.array_except("needed", "tokens")) == 0
    ).groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))
    return judged.join(verdicts, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("label", "mined", F.lit(OTHERWISE)).alias("verdict")
    )
