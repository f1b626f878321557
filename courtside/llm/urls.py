"""URL filters: host and path rules, and trust carried over the links between hosts.

Rules settle the pages they fit.  For all others, the hosts of allowed pages
are seeds of trust and the hosts of blocked pages seeds of distrust.  Trust
follows links, as a personalised PageRank; distrust runs against them, since
whoever links to a blocked host shares its fault.  Both are counted in seed
pages, and each host is judged by how the two compare on that host, so pages
that no edge connects to it have no say.

Host edges are the absolute links in the pages and, because whoever runs a
domain answers for the hosts below it, edges both ways at every step from a host
up to its registered domain, whether or not the domains between have pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import read_table
from courtside.storage import ensure_checkpoint_dir

#: Verdict, host (with all its subdomains) and start of the path of every rule.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: The host of a link to another site.
ABSOLUTE_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""

#: Endings under which anyone can register a name (as ``co.uk``), and numeric addresses: neither is a parent domain.
NO_PARENT = r"^(?:(?:ac|co|com|edu|gob|gov|gouv|mil|ne|net|nom|or|org)\.[a-z]{2}|[\d.]+)(?::\d*)?$"
#: The longest name a host can have.
LONGEST_HOST = 253

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def parent_edges(hosts: DataFrame) -> DataFrame:
    """Every step ``src`` to ``dst`` from the hosts in column ``host`` up through their parent domains, once each."""
    named = hosts.filter((F.length("host") <= LONGEST_HOST) & ~F.col("host").rlike(NO_PARENT)).distinct()
    labels = F.split("host", r"\.")
    domain = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(domain(i).alias("src"), domain(i + 1).alias("dst")))
    steps = named.filter(F.size(labels) > 2).select(F.explode(steps).alias("step")).select("step.*")
    return steps.filter(~F.col("dst").rlike(NO_PARENT)).distinct()


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges ``src``, ``dst`` between different hosts, from ``host`` and ``html`` of pages."""
    linked = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), 1)).alias("dst"))
    linked = linked.withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    linked = linked.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    linked = linked.checkpoint()
    hosts = pages.select("host").union(linked.select("dst"))
    parent = parent_edges(hosts).select("src", "dst", F.lit(1.0).alias("weight"))
    below = parent.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    edges = linked.unionByName(parent).unionByName(below).filter("src != '' and dst != '' and src != dst")
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def personalised_pagerank(
    spark: SparkSession, edges: DataFrame, seeds: DataFrame, damping: float = 0.5, tolerance: float = 1e-3
) -> DataFrame:
    """Scores ``walk``, ``node``, ``score`` of walks over weighted edges that restart at their seeds.

    ``edges`` has ``walk``, ``src``, ``dst`` and ``weight``; ``seeds`` has
    ``walk``, ``node`` and ``weight``.  Walks with different names are independent and
    advance together.  A walk starts with the whole weight of its seeds, so scores of
    different walks compare as their seeds do.  Each round adds what one more step brings.  That
    shrinks by ``damping`` every round, so the number of rounds follows from
    ``tolerance`` alone.
    """
    ensure_checkpoint_dir(spark)
    out = edges.groupBy("walk", "src").agg(F.sum("weight").alias("total"))
    chance = (F.col("weight") / F.col("total") * damping).alias("p")
    moves = edges.join(out, ["walk", "src"]).select("walk", F.col("src").alias("node"), "dst", chance).checkpoint()
    front = seeds.select("walk", "node", (F.col("weight") * (1 - damping)).alias("score")).checkpoint()
    scores, left = front, 1.0
    while left > tolerance:
        front = front.join(moves, ["walk", "node"]).groupBy("walk", F.col("dst").alias("node")).agg(
            F.sum(F.col("score") * F.col("p")).alias("score")
        )
        front = front.checkpoint()
        scores, left = scores.union(front), left * damping
    return scores.groupBy("walk", "node").agg(F.sum("score").alias("score"))


def judged_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules=RULES,
    margin: float = 0.0,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``pages`` without the html, with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A page that no rule fits is blocked if its host has more distrust than
    trust, by over ``margin`` as a share of both together; hosts that neither
    reaches are allowed.  Null urls and urls without ``://`` have an empty host and are allowed.
    """
    host, path = url_parts(F.col(url_col))
    others = [c for c in pages.columns if c not in (html_col, "host", "path", "rule", "verdict")]
    parts = pages.select(*others, host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))

    ensure_checkpoint_dir(spark)
    seeds = ruled.filter("host != '' and found is not null").groupBy(F.col("found.verdict").alias("walk"), F.col("host").alias("node"))
    seeds = seeds.agg(F.count("*").cast("double").alias("weight")).checkpoint()
    edges = host_edges(pages.select(host.alias("host"), F.col(html_col).alias("html"))).checkpoint()
    forth = edges.select(F.lit("allow").alias("walk"), "src", "dst", "weight")
    back = edges.select(F.lit("block").alias("walk"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    scores = personalised_pagerank(spark, forth.union(back), seeds)
    trust = F.sum(F.when(F.col("walk") == "allow", F.col("score")).otherwise(-F.col("score")))
    balance = F.round(trust / F.sum("score"), 9)  # equal trust and distrust stay equal in whatever order they were added
    blocked = (
        scores.groupBy(F.col("node").alias("host"))
        .agg(balance.alias("balance"))
        .filter(F.col("balance") < -margin)
        .select("host", F.lit("block").alias("by_host"))
    )
    return ruled.join(blocked, "host", "left").select(
        *others, "host", "path", "found.rule", F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every stored page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judged_urls(spark, pages).select("page_id", "host", "path", "rule", "verdict")
