"""URL filter: lists decide what they name, and templates learned from them decide the rest.

The paths of each host form a tree. Segments that many pages share keep their names, all
others become wildcards, so that /news/4711 and /news/4712 have one template, /news/*. Pages
that the lists decide are the examples: a template whose examples are nearly all blocked is
rejected with the rest of its pages. Everything is Spark SQL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.session import cut_lineage

#: What to do with a host, its subdomains and the paths that begin so: (host, path, verdict).
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Segments of a path that tell templates apart; what follows is one wildcard.
DEPTH = 8
#: A segment keeps its name if so many pages, and one in so many of its host, have it at its place.
PAGES, SHARE = 5, 50
#: Examples that the general share of blocked pages counts for, and the purity that rejects a template.
PRIOR, PURITY = 2.0, 0.9
#: Hosts with one page in so many are joined by broadcast: there are no more than that.
BUSY = 1000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without one."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _fitting(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Name and verdict of the longest rule that fits `host` and `path`, else NULL."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _join_hosts(urls: DataFrame, facts: DataFrame) -> DataFrame:
    """`urls` with what is known of their hosts (`facts`: host, pages, and more), if anything.

    Busy hosts, of which there are few, never pass through a shuffle.
    """
    busy = facts.where(F.col("pages") * BUSY >= facts.agg(F.sum("pages")).scalar())
    seldom = urls.join(F.broadcast(busy.select("host")), "host", "left_anti")
    return urls.join(F.broadcast(busy), "host").unionByName(seldom.join(facts, "host", "left"))


def _named_segments(urls: DataFrame) -> DataFrame:
    """host, pages, and `named`: its segments that keep their names, each with its place."""
    pages = urls.groupBy("host").agg(F.count("*").alias("pages"))
    places = urls.select("host", F.posexplode(F.slice("segments", 1, DEPTH)).alias("at", "segment")).groupBy("host", "at", "segment").agg(F.count("*").alias("n"))
    shared = places.where(F.col("n") >= PAGES).join(pages, "host").where(F.col("n") * SHARE >= F.col("pages"))
    named = shared.groupBy("host").agg(F.collect_list(F.concat_ws(":", "at", "segment")).alias("named"))
    return pages.join(named, "host", "left")


def _template(segments: Column, named: Column) -> Column:
    def place(segment, at):
        return F.when(F.array_contains(named, F.concat_ws(":", at, segment)), segment).otherwise(F.lit("*"))

    rest = F.when(F.size(segments) > DEPTH, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.lit("/"), F.array_join(F.concat(F.transform(F.slice(segments, 1, DEPTH), place), rest), "/"))


def _rejected(placed: DataFrame) -> DataFrame:
    """Templates to reject, by host, from `placed` pages: host, template, verdict of a rule.

    Branches of a host that differ in their named segments only are merged where their shares
    of blocked examples don't differ by more than chance (two standard deviations).
    """
    blocked = F.count_if(F.col("listed.verdict") == "block")
    counts = placed.groupBy("host", "template").agg(F.count("listed").alias("examples"), blocked.alias("blocked")).where("examples > 0")
    shape = F.regexp_replace("template", "[^/*]+", "*")
    pools = counts.groupBy("host", shape.alias("shape")).agg((F.sum("blocked") / F.sum("examples")).alias("share"))
    compared = counts.withColumn("shape", shape).join(pools, ["host", "shape"])
    apart = F.abs(F.col("blocked") - F.col("examples") * F.col("share"))
    chance = 2 * F.sqrt(F.col("examples") * F.col("share") * (1 - F.col("share")))
    branches = compared.withColumn("branch", F.when(apart <= chance + 1e-9, F.col("shape")).otherwise(F.concat(F.lit("alone "), "template")))
    merged = branches.groupBy("host", "branch").agg(F.sum("examples").alias("examples"), F.sum("blocked").alias("blocked"), F.collect_list("template").alias("templates"))
    usual = counts.agg(F.sum("blocked") / F.sum("examples")).scalar()
    bad = merged.where((F.col("blocked") + PRIOR * usual) / (F.col("examples") + PRIOR) >= PURITY)
    return bad.groupBy("host").agg(F.flatten(F.collect_list("templates")).alias("rejected"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Whether to keep each page, by its URL.

    Returns `id_col`, `host`, `path`, `rule` (the longest that fits, NULL if none does), `verdict` (allow
    or block) and `template` (of the path, within its host) for every row. A rule fits its host
    and all subdomains. Where no rule fits, a page is blocked if its template is rejected, and allowed
    otherwise; templates without examples are allowed.

    A URL that is NULL or has no `://` has an empty host and path. Repeated rows are judged alike and
    count each time. No rows give no rows. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.select("*", _fitting(rules).alias("listed"), F.split(F.regexp_replace("path", "^/", ""), "/", DEPTH + 1).alias("segments"))
    named = cut_lineage(_named_segments(urls))
    template = _template(F.col("segments"), F.coalesce("named", F.array().cast("array<string>"))).alias("template")
    placed = _join_hosts(urls, named).select("host", template, "listed")
    facts = cut_lineage(named.join(_rejected(placed), "host", "left"))
    judged = _join_hosts(urls, facts).select("*", template)
    learned = F.when(F.array_contains("rejected", F.col("template")), "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("listed.name").alias("rule"), F.coalesce("listed.verdict", learned).alias("verdict"), "template")
