"""URL filtering: list rules first, then trust spread over the link graph.

A rule is a host and the start of a path; it covers the host and its subdomains,
and the longest fitting rule decides.  For URLs that no rule covers, the links of
the crawled pages decide: trust flows from hosts that the rules allow along their
links, and distrust flows from blocked hosts back to the hosts that link to them.
Both are personalised PageRanks over edges between hosts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.7
TOLERANCE = 0.01  # share of all rank that further rounds could still move, at most
BLOCK, ALLOW = "block", "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (``("block", "example.com/de/")``) that fits, as verdict and rule."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts: ``host``, ``to_host`` and the share of the host's links.

    ``pages`` has ``host`` and ``html``.  A link with a host names it; any other
    link stays on its own host and tells nothing about others.
    """
    targets = F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"), F.lit(1))
    links = (
        pages.select("host", F.explode(targets).alias("to_host"))
        .select("host", F.translate("to_host", UPPER, LOWER).alias("to_host"))
        .where("host <> '' and host <> to_host")
        .groupBy("host", "to_host")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    outgoing = links.groupBy("host").agg(F.sum("links").alias("outgoing"))
    return links.join(outgoing, "host").select("host", "to_host", (F.col("links") / F.col("outgoing")).alias("share"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``node`` and ``rank`` for every node reached from the seeds.

    ``edges`` has ``node``, ``to_node`` and ``share`` (of a node's rank that goes
    there), ``seeds`` has ``node`` and ``weight``.  Each seed spreads its own weight,
    so ranks from different sets of seeds compare, and seeds elsewhere change nothing.
    Each round moves at most ``damping`` of what moved before, which gives the number
    of rounds.
    """
    start = stored(seeds.select("node", (F.col("weight") * F.lit(1 - damping)).alias("rank")), "rank-seeds")
    ranks = start
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        moved = edges.join(ranks, "node").select(
            F.col("to_node").alias("node"), (F.lit(damping) * F.col("share") * F.col("rank")).alias("rank")
        )
        if moved.isEmpty():
            break
        ranks = stored(moved.unionByName(start).groupBy("node").agg(F.sum("rank").alias("rank")), "ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], margin: float = 1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url`` and ``html``.

    A host where the rules allow (block) more than half of the pages is a trusted
    (blocked) seed.  A URL without a rule is blocked if its host's distrust is above
    ``margin`` times its trust.  Hosts that no link ties to a blocked one are
    allowed, as are URLs without a host.  Existing columns of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    row = F.struct(*[c for c in pages.columns if c not in added])
    parts = pages.select(row.alias("row"), "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    share = lambda verdict: F.avg((F.coalesce(F.col("fit.verdict"), F.lit("")) == verdict).cast("int"))
    hosts = stored(judged.groupBy("host").agg(share(ALLOW).alias("allowed"), share(BLOCK).alias("blocked")).where("host <> ''"), "hosts")
    links = stored(host_links(judged.select("host", "html")), "host-links")
    trust = spread(
        links.withColumnsRenamed({"host": "node", "to_host": "to_node"}),
        hosts.where("allowed > 0.5").select(F.col("host").alias("node"), F.col("allowed").alias("weight")),
    )
    incoming = links.groupBy("to_host").agg(F.sum("share").alias("incoming"))
    backwards = links.join(incoming, "to_host").select(
        F.col("to_host").alias("node"), F.col("host").alias("to_node"), (F.col("share") / F.col("incoming")).alias("share")
    )
    distrust = spread(backwards, hosts.where("blocked > 0.5").select(F.col("host").alias("node"), F.col("blocked").alias("weight")))
    suspect = (
        distrust.select(F.col("node").alias("host"), F.col("rank").alias("distrust"))
        .join(trust.select(F.col("node").alias("host"), F.col("rank").alias("trust")), "host", "left")
        .where(F.col("distrust") > F.lit(margin) * F.coalesce("trust", F.lit(0.0)))
        .select("host", F.lit(BLOCK).alias("spread"))
    )
    verdict = F.coalesce("fit.verdict", "spread", F.lit(ALLOW))
    return judged.drop("html").join(suspect, "host", "left").select("row.*", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
