"""URL filtering by rules and, where no rule fits, by trust that flows along links between hosts.

Hosts are seeded by the share of their pages that an allow or a block rule covers. Trust flows
from a host to those it links to; distrust flows the other way, from a host to those that link to
it. Both are personalised PageRanks over the same edges, computed together. A host whose distrust
exceeds its trust by the threshold is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.session import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Chance of following a link, and the share of the threshold below which all moving scores together no longer matter.
FOLLOW, TOLERANCE = 0.85, 1e-3
# A host is blocked from this surplus of distrust on: what a host gets of which half the pages are blocked by rule.
THRESHOLD = 0.5 * (1 - FOLLOW)


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
         UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; else empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, one row per pair with their number."""
    urls = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), F.lit(1))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (
        pages.select("host", F.explode(urls).alias("link")).select(F.col("host").alias("source"), host_of(link).alias("target"))
        .where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("links")))


def host_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from seeds of the same columns and ``host_links``.

    Hosts that neither are seeded nor reached have no row.
    """
    flows = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    given = flows.groupBy("kind", "giver").agg(F.sum("links").alias("all_links"))
    flows = stored(flows.join(given, ["kind", "giver"]).select(
        "kind", "giver", "taker", (F.col("links") / F.col("all_links") * FOLLOW).alias("share")), "host_flows")
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "score")).where("score > 0")
    start = materialize(start.withColumn("score", F.col("score") * (1 - FOLLOW)))
    # Each round passes on only what arrived in the round before; the score is the sum of all rounds.
    # All moving scores may meet at one host, so their sum decides; each round leaves at most FOLLOW of it.
    total = moving = start
    while (moving.agg(F.sum("score")).first()[0] or 0) >= TOLERANCE * THRESHOLD:
        moving = materialize(
            moving.withColumnRenamed("host", "giver").join(flows, ["kind", "giver"])
            .groupBy(F.col("taker").alias("host"), "kind").agg(F.sum(F.col("score") * F.col("share")).alias("score")))
        total = materialize(total.unionByName(moving).groupBy("host", "kind").agg(F.sum("score").alias("score")))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return total.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` has ``url`` and ``html``. An address that is null or has no ``://`` has an empty
    host and path, fits no rule and is allowed. Repeated rows each get the same verdict.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), "html")
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    covered = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = urls.where("host != ''").groupBy("host").agg(covered("allow").alias("trust"), covered("block").alias("distrust"))
    scores = host_scores(seeds, host_links(urls))
    blocked = scores.where(F.col("distrust") - F.col("trust") >= THRESHOLD).select("host", F.lit("block").alias("by_host"))
    return urls.drop("html").join(blocked, "host", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the address of every page."""
    return judge_urls(read_table(spark, base, "pages", ["page_id", "url", "html"]))
