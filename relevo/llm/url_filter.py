"""Allow and block rules for pages, carried over to aliases of a URL.

A rule names a host and the start of a path; it fits the host and its subdomains, and
the longest rule that fits decides.  A URL without a rule takes the decision of the
URLs it is equivalent to: redirects (``meta refresh``) and canonical links are edges,
and all URLs of one connected component are aliases.  One blocked alias blocks the
others, unless an alias is explicitly allowed.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no
rule and has no alias, so it is allowed; null pages have no links; repeated rows are
judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import tables
from relevo.llm.components import components

RULES = ("allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/")


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What makes two URLs the same page: host, path and query; null for what is no URL."""
    rest = F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))
    return F.when(url.contains("://"), F.regexp_replace(rest, r"^([^/?]*)(?=\?|$)", "$1/"))


def matching_rule(host: Column, path: Column, rules: tuple[str, ...] = RULES) -> Column:
    """The longest rule that fits, as ``allow org/``; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.split(" ", 1)[1])):  # the longest is tested first
        domain, slash, start = rule.split(" ", 1)[1].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def links(pages: DataFrame) -> DataFrame:
    """Pairs of URLs (a, b) that a redirect or a canonical link makes equivalent."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    wanted = F.filter(tags, lambda t: t.rlike(
        r"""(?i)\srel\s*=\s*["']?[^"'>]*\bcanonical\b|\shttp-equiv\s*=\s*["']?refresh\b"""))
    found = pages.where("html is not null and url is not null").select("url", F.explode(wanted).alias("tag"))
    target = F.coalesce(*[F.nullif(F.regexp_extract("tag", p, 1), F.lit("")) for p in (
        r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)""", r"""(?i)url\s*=\s*["']?\s*([^"'\s>]+)""")])
    found = found.select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("to"))
    scheme, site = F.regexp_extract("url", r"^(.*?:)//", 1), F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    full = (F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
            .when(F.col("to").startswith("//"), F.concat(scheme, "to"))
            .when(F.col("to").startswith("/"), F.concat(site, "to"))
            .otherwise(F.concat(site, F.regexp_replace(path_of(F.col("url")), r"[^/]*$", ""), "to")))
    return found.select(F.col("url").alias("a"), full.alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, rules: tuple[str, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page."""
    linked = tables.written(links(pages), "links")
    groups = components(linked.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    ends = linked.select(F.explode(F.array("a", "b")).alias("url")).select(
        address(F.col("url")).alias("node"), matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules).alias("rule"))
    group_verdict = (groups.join(ends.where("rule is not null").distinct(), "node").groupBy("component")
                     .agg(F.min(F.split("rule", " ")[0]).alias("verdict")))  # "allow" comes before "block"
    inherited = tables.written(groups.join(group_verdict, "component").select("node", "verdict"), "inherited")
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("node"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(inherited, "node", "left").select(
        "page_id", "host", "path", F.split("rule", " ")[1].alias("rule"),
        F.coalesce(F.split("rule", " ")[0], "verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(tables.read(spark, data_dir, "pages"))
