"""URL filters that also reach a blocked page's aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/ ? #`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def attribute(tag: Column, name: str) -> Column:
    """An attribute's value, with either quote or none; else empty. Values of other attributes are skipped whole."""
    # The possessive loop needs no stack, however long the tag is.
    value = rf"""(?is)^<\w+(?:(?!(?<=[\s"'/]){name}\s*=)(?:[^"'>]|"[^"]*"|'[^']*'))*+{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.trim(F.concat(*(F.regexp_extract(tag, value, k) for k in (1, 2, 3))))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``src, dst`` for each canonical address or redirect in a page's HTML, whatever the case and order of attributes."""
    tags = F.regexp_extract_all("html", F.lit(r"""(?is)<(?:link|meta)\s(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>"""), F.lit(0))
    found = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select(F.col("url").alias("src"), F.explode(tags).alias("tag"))
    tag = F.col("tag")
    canonical = tag.rlike("(?i)^<link") & attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    refresh = tag.rlike("(?i)^<meta") & (F.lower(attribute(tag, "http-equiv")) == "refresh")
    target = F.trim(F.regexp_extract(attribute(tag, "content"), r"""(?is)\burl\s*=\s*["']?([^"']+)""", 1))
    return found.select("src", F.when(canonical, attribute(tag, "href")).when(refresh, target).alias("dst")).where("dst <> ''")


def fitting_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``action`` to distinct ``url, host, path``: the longest rule that fits, else null.

    A rule fits its host and all its subdomains when the path starts with the rule's.
    Each host is looked up by all its suffixes, so the join is on equal values.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keyed = rules.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), "action").withColumn("rule", F.concat("suffix", "prefix"))
    hits = urls.withColumn("suffix", F.explode(suffixes)).join(keyed, "suffix").where("startswith(path, prefix)")
    best = hits.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "action")).alias("best"))
    return urls.join(best.select("url", "best.rule", "best.action"), "url", "left")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``alias_of`` for every page.

    ``rules`` has ``host, path, action`` (allow or block) and ``links`` has ``src,
    dst``: redirects and canonical links. The longest fitting rule decides. A page
    without one follows its aliases, all addresses that links connect to it: allow
    if a rule allows any of them, else block if a rule blocks any, else allow.
    ``alias_of`` is the smallest address among them, null for a page without links.

    A null address, or one without ``://``, has an empty host and path and fits no
    rule. Repeated pages are each judged. Links with a null end are ignored; links may
    lead to addresses that aren't pages. Equal rules with both actions block.
    Other columns are ignored, and an empty table gives no rows.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("url"))
    urls = pages.select("url").unionByName(ends).where("url is not null").distinct()
    ruled = stage(fitting_rule(urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules), "ruled-urls")
    aliases = connected_components(links, "src", "dst").withColumnRenamed("node", "url")
    known = aliases.join(ruled.where("action is not null"), "url").groupBy("component").agg(
        F.max(F.col("action") == "allow").alias("allowed")
    )
    spread = aliases.join(known, "component", "left").select(
        "url", F.col("component").alias("alias_of"), F.when(~F.col("allowed"), "block").alias("inherited")
    )
    verdicts = ruled.join(spread, "url", "left").select(
        "url", "rule", "alias_of", F.coalesce("action", "inherited").alias("verdict")
    )
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        "alias_of",
    )
