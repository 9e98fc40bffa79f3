"""Allowing and blocking urls by host and path rules that also reach a page's aliases.

Pages that redirect or name another url as their canonical one are the same page.  What a rule says
about one alias holds for all of them that no rule names.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tally.llm.components import connected_components
from tally.operators.relational import join_group_values

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters that only say where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*(&|$)"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A to Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit(""))


def address_of(url: Column) -> Column:
    """One spelling for a page's urls: without scheme, fragment, tracking parameters and last slash.

    NULL where there is no host.
    """
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, PARTS, 4), TRACKING, ""), "[?&]+$", "")
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), query))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)``: where each page redirects to and which url it calls its canonical one.

    Targets are resolved as a browser does, against the page's url and with character references decoded.
    """
    url = F.col(url_col)
    targets = F.array(*[F.regexp_extract(html_col, pattern, 1) for pattern in (CANONICAL, REFRESH)])
    return (
        pages.select(url.alias("url"), F.explode(targets).alias("target"))
        .where((F.col("target") != "") & F.col("url").contains("://"))
        .select("url", _resolved("url", "target").alias("target"))
        .where(F.col("target").contains("://"))
    )


@F.pandas_udf(StringType())
def _resolved(urls: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([_join(url, unescape(target)) for url, target in zip(urls, targets)], dtype=object)


def _join(url: str, target: str) -> str | None:
    try:
        return urljoin(url, target)
    except ValueError:  # a malformed host
        return None


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of these names.

    ``rules`` has ``rule``, a host and the start of a path as in ``example.org/en/``, and ``verdict``,
    ``allow`` or ``block``.  A rule fits its host and all subdomains; the longest that fits decides, and
    of contradicting copies the one that allows.  ``links`` are pairs of urls of the same page.

    Pages that no rule fits follow their aliases: they are allowed if one of them is allowed by a rule,
    else blocked if one is blocked.  Pages without such an alias, or without a url, are allowed.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_col)
    placed = pages.select(*kept, host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("_page"))
    ends = links.select(*[address_of(F.col(c)).alias(c) for c in links.columns])
    groups = connected_components(ends)
    other = links.select(F.explode(F.array(*links.columns)).alias("url")).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("_page")
    )
    everywhere = placed.select("host", "path", "_page").union(other).distinct()
    ruled = _longest_rules(everywhere, rules)
    named = join_group_values(everywhere, ruled, ["host", "path"])
    aliases = named.where(F.col("_page").isNotNull()).join(groups, F.col("_page") == F.col("node"), "left")
    said = (
        aliases.groupBy(F.coalesce("component", "_page").alias("_group"))
        .agg(F.min("verdict").alias("_said"))  # allow sorts before block
    )
    where = join_group_values(placed, ruled, ["host", "path"], "left").join(groups, F.col("_page") == F.col("node"), "left")
    return join_group_values(where.withColumn("_group", F.coalesce("component", "_page")), said, ["_group"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", "_said", F.lit(ALLOW)).alias("verdict")
    )


def _longest_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for each different host and path that a rule fits."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    split = rules.select(
        F.substring_index("rule", "/", 1).alias("rule_host"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("rule_path"),
        F.struct(F.length("rule").alias("length"), (F.col("verdict") == ALLOW).alias("allows"), "rule", "verdict").alias("best"),
    )
    candidates = places.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    return (
        candidates.join(split, F.col("suffix") == F.col("rule_host"))
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path").agg(F.max("best").alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
