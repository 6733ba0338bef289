"""URL filtering with pattern rules indexed by their rarest literal token.

A rule's regular expression can only match an address that holds all of the
rule's literal tokens.  The rarest of them, counted over all addresses, is the
rule's index key; the tokens of an address fetch the candidate rules, and only
those run their expressions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TOKEN = "[a-z0-9]+"


class Rule(NamedTuple):
    """One rule on ``host + path``: a verdict, a regular expression and the whole tokens that each match contains.

    ``label`` is reported with the verdict (null for unnamed patterns); the
    highest ``rank`` among the matching rules wins.
    """

    label: str | None
    verdict: str
    regex: str
    tokens: list[str]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as ``example.com/en/``: the host with all subdomains, and paths that start with the given one."""
    host, _, path = site.partition("/")
    # The last token of a path may go on in the address, so it can't be looked up.
    whole = re.findall(r"[a-z0-9]+(?![a-z0-9]|$)", _lower(f"{host}/{path}"))
    return Rule(site, verdict, rf"^([^/]*\.)?{_quoted(host)}/{_quoted(path)}", whole, 1000 + len(site))


def word_rule(verdict: str, word: str) -> Rule:
    """An unnamed pattern: ``word`` as a whole token anywhere in the address, below every site rule."""
    return Rule(None, verdict, rf"(?i)(^|[^a-z0-9]){_quoted(word)}([^a-z0-9]|$)", [_lower(word)], 0)


#: Address words that mark pages without prose worth training on.
LOW_VALUE_WORDS = ["casino", "porn", "xxx", "viagra", "torrent", "login", "signup", "checkout", "cart"]


def _lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty if the address is null or has no ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return _ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def filter_urls(
    pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Judge every address; returns the id, ``host``, ``path``, ``rule`` and ``verdict``, one row per input row.

    An address that no rule matches gets ``default`` and a null rule.  Equal
    addresses are judged once, so a frequent one costs no more than a rare one.
    """
    spark: SparkSession = pages.sparkSession
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    # The empty token fetches rules without any literal token.
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(_ascii_lower(F.concat("host", "path")), F.lit(_TOKEN), F.lit(0))))
    addresses = rows.select("host", "path").distinct().withColumn("token", F.explode(tokens))

    table = spark.createDataFrame(
        [(n, *r[:3], r.tokens or [""], r.rank) for n, r in enumerate(rules)],
        "number int, label string, verdict string, regex string, tokens array<string>, rank int",
    )
    of_rules = table.select("*", F.explode("tokens").alias("token"))
    counts = addresses.join(of_rules.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = Window.partitionBy("number").orderBy(F.coalesce("count", F.lit(0)), "token")
    index = of_rules.join(counts, "token", "left").withColumn("nth", F.row_number().over(rarest)).filter("nth = 1")

    matched = (
        addresses.join(index.select("token", "number", "label", "verdict", "regex", "rank"), "token")
        .filter("concat(host, path) rlike regex")
        .groupBy("host", "path")
        .agg(F.max(F.struct("rank", F.negative("number").alias("order"), "label", "verdict")).alias("best"))
    )
    return rows.join(matched, ["host", "path"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.label").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
