"""Judges page URLs by rules and, where no rule fits, by the links between hosts.

Blocked pages make a host distrusted, the other pages of a host that a rule
names make it trusted, each by their number.  Trust flows along links (a
trusted host links to good ones), distrust flows against them (who links to a
blocked host is suspect), both as personalised PageRank over host edges.  A
host is blocked when distrust makes up more than ``threshold`` of what it has
and receives; a host that neither reaches is allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.tables import read_table
from statura.sources.workdir import staged


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

#: Hosts of links that name one; links within a site carry nothing between hosts.
LINK_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lowered(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or where ``://`` is missing."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return lowered(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), null without one; the longer host wins a tie."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*reversed(found))


def personalised_pagerank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Columns ``host`` and ``score`` (summing to the seeds' weight): where walks that restart at the seeds stay.

    ``edges`` has src, dst and share (of the walks that leave src), ``seeds``
    host and weight.  The walks go on until less than ``tolerance`` of them
    are under way; those that end at a host without links restart too, which
    scales all scores alike.  Without seeds there are no scores.
    """
    flow = staged(seeds.select("host", F.col("weight").cast("double").alias("score")), "seeds")
    visits, started = flow, flow.agg(F.sum("score")).first()[0]
    under_way = started
    while under_way and under_way >= tolerance * started:
        moved = edges.join(flow, edges["src"] == flow["host"]).groupBy(F.col("dst").alias("host"))
        flow = staged(moved.agg(F.sum(F.col("score") * F.col("share") * damping).alias("score")), "flow")
        visits, under_way = visits.union(flow), flow.agg(F.sum("score")).first()[0]
    scores = staged(visits.groupBy("host").agg(F.sum("score").alias("score")), "visits")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("host", (F.col("score") * (F.lit(started) / F.lit(total))).alias("score"))


def shares(edges: DataFrame) -> DataFrame:
    """Each edge's part of the links that leave its source."""
    out = staged(edges.groupBy("src").agg(F.sum("links").alias("all")), "out-links")
    return staged(edges.join(out, "src").select("src", "dst", (F.col("links") / F.col("all")).alias("share")), "shares")


def judged(pages: DataFrame, rules: list[Rule], threshold: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, distrust (share, null where a host is unknown).

    Null URLs have an empty host, which no link touches; null pages have no
    links.  Repeated rows are judged each.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    found = split.withColumn("found", longest_rule(rules, F.col("host"), F.col("path"))).select("id", "host", "path", "found.*", "html")

    links = found.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), 1)).alias("to"))
    edges = links.select("src", lowered(F.col("to")).alias("dst")).where("src not in ('', dst)").groupBy("src", "dst").agg(F.count("*").alias("links"))
    edges = staged(edges, "edges")
    hosts = found.groupBy("host").agg(F.count("*").alias("pages"), F.count("verdict").alias("ruled"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    hosts = staged(hosts.where("ruled > 0"), "hosts")
    trust = personalised_pagerank(shares(edges), hosts.where("blocked < pages").select("host", (F.col("pages") - F.col("blocked")).alias("weight")))
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    distrust = personalised_pagerank(shares(turned), hosts.where("blocked > 0").select("host", F.col("blocked").alias("weight")))
    both = trust.select("host", F.lit(0.0).alias("bad"), F.col("score").alias("good")).union(distrust.select("host", "score", F.lit(0.0)))
    both = both.groupBy("host").agg((F.sum("bad") / (F.sum("bad") + F.sum("good"))).alias("distrust"))

    known = found.drop("html").join(staged(both, "distrust"), "host", "left")
    by_links = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return known.select("id", "host", "path", "rule", F.coalesce("verdict", by_links).alias("verdict"), "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judged(read_table(spark, data_dir, "pages"), RULES).withColumnRenamed("id", "page_id")
