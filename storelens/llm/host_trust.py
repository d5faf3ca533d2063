"""Judging web pages by address: listed rules first, then what the links between hosts say.

Rules name a host and the start of a path; they hold for the host and its subdomains, and the
longest one that fits a page decides. Pages without a rule are judged by their host. A host with a
rule's verdict on most of its pages is a seed. Trust flows from trusted seeds along links: a page
that a trusted host links to gains from it. Distrust flows from blocked seeds against the links: who
links to a blocked host is suspect. Both are personalised PageRanks over the edges between hosts. A
host is blocked where distrust makes up more than a given share of the two.

Everything runs in Spark SQL functions. Links within a host say nothing about it and are left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import cut_lineage

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Absolute links, with or without a scheme; others stay within the page's host.
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
# Rounds end once less than this share of all trust and distrust is still on its way.
TOLERANCE = 1e-4
MAX_DISTRUST = 0.5


@dataclass(frozen=True)
class Rule:
    """A verdict on all pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest fitting rule, or NULL. Of equally long ones a block wins, then the longer host."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", -len(r.host), r.name))
    return F.coalesce(F.lit(None).cast("struct<rule: string, verdict: string>"), *(
        F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered))


def host_edges(pages: DataFrame) -> DataFrame:
    """Pages of one host that link to another, as (source, target, pages); ``pages`` holds ``host`` and ``html``."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower_ascii))
    links = pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    return links.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("pages"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host that any of it reaches.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``, the shares that start there. In each round
    a host passes on what it just received, damped: trust to the hosts it links to, distrust to those
    that link to it, in proportion to the linking pages. What is still on its way shrinks by the
    damping factor at least, which bounds the number of rounds. Hosts without links pass nothing on.
    """
    shares = edges.groupBy("source").agg(F.sum("pages").alias("given"))
    received = edges.groupBy("target").agg(F.sum("pages").alias("taken"))
    weighed = edges.join(shares, "source").join(received, "target")
    ways = cut_lineage(weighed.select(F.col("source").alias("host"), F.col("target").alias("next"),
                                      (F.col("pages") / F.col("given")).alias("forward"), F.lit(0.0).alias("back"))
                       .unionByName(weighed.select(F.col("target").alias("host"), F.col("source").alias("next"),
                                                   F.lit(0.0).alias("forward"), (F.col("pages") / F.col("taken")).alias("back"))))
    moving = cut_lineage(seeds.select("host", *((F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust"))))
    reached = [moving]
    while True:
        moving = cut_lineage(ways.join(moving, "host").groupBy(F.col("next").alias("host")).agg(
            (F.sum(F.col("trust") * F.col("forward")) * damping).alias("trust"),
            (F.sum(F.col("distrust") * F.col("back")) * damping).alias("distrust")).where("trust > 0 or distrust > 0"))
        left = moving.agg(F.sum("trust") + F.sum("distrust")).first()[0] or 0.0
        reached.append(moving)
        if left <= tolerance * (1 - damping):
            break
    return reduce(DataFrame.unionByName, reached).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html", max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every page.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; the
    path follows up to ``?`` or ``#``. Both are empty for a NULL address or one without ``://``;
    such pages, and hosts that neither trust nor distrust reaches, are allowed. NULL html has no
    links. Repeated rows all count and are all returned. ``rules`` are compiled into the query, so
    they should number hundreds, not millions.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    located = pages.select(F.col(id_column).alias("id"), lower_ascii(F.regexp_extract(url, ADDRESS, 1)).alias("host"),
                           F.regexp_extract(url, ADDRESS, 2).alias("path"), F.col(html_column).alias("html"))
    ruled = located.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))

    share = lambda verdict: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    seeds = cut_lineage(seeds.where("allowed > 0.5 or blocked > 0.5").select(
        "host", (F.col("allowed") > 0.5).cast("double").alias("trust"), (F.col("blocked") > 0.5).cast("double").alias("distrust")))
    trusted, blocked = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    seeds = seeds.select("host", (F.col("trust") / F.lit(trusted or 1.0)).alias("trust"),
                         (F.col("distrust") / F.lit(blocked or 1.0)).alias("distrust"))
    hosts = propagate(cut_lineage(host_edges(located)), seeds)

    judged = ruled.drop("html").join(hosts, "host", "left")
    suspect = F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    return judged.select("id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce(F.col("found.verdict"), F.when(suspect, "block"), F.lit("allow")).alias("verdict"),
                         *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")))
