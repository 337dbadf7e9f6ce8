"""URL filter: explicit host and path rules, then the reputation of the host.

A host's share of poor pages is estimated by empirical Bayes. Outcomes of its pages are shrunk towards
its registered domain, the domain towards its suffix and the suffix towards all pages, each through a
beta prior whose strength is itself estimated from how much the groups of that level differ. A host is
blocked when the lower bound of its posterior share of poor pages is above a limit, so a few bad pages
on a little-known host do not block it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

#: (verdict, host, path): fits the host and its subdomains when the URL's path starts with the rule's.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: A page with fewer visible words than this counts as poor.
MIN_WORDS = 60
#: Hosts are blocked when their share of poor pages is above this with the confidence of ``Z``.
MAX_POOR_SHARE = 0.5
Z = 1.645

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_outcomes(pages: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(host, poor): whether each page shows fewer than ``min_words`` words. A null page is poor."""
    visible = F.regexp_replace("html", r"(?s)<(script|style|nav|footer)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    words = F.size(F.split(F.trim(F.regexp_replace(visible, r"\s+", " ")), " "))
    return pages.select(host_of(F.col("url")).alias("host"),
                        F.when(F.coalesce(words, F.lit(0)) < min_words, 1).otherwise(0).alias("poor"))


def _shrunk(groups: DataFrame, key: str, parents: DataFrame, parent: str) -> DataFrame:
    """Add to ``groups`` (key, parent, n, poor) the prior's ``strength`` and the shrunk ``share``.

    The strength comes from the analysis-of-variance estimate of the correlation within groups: where
    groups hardly differ from their parents it is large, where they differ much it is near 1.
    """
    g = groups.join(parents.select(F.col(parent), F.col("share").alias("prior")), parent)
    p = F.col("poor") / F.col("n")
    sums = g.agg(F.count("*").alias("k"), F.sum("n").alias("all_n"),
                 (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("mean_n"),
                 F.sum(F.col("n") * (p - F.col("prior")) ** 2).alias("between"),
                 F.sum(F.col("n") * p * (1 - p)).alias("within"))
    msb = F.col("between") / F.greatest(F.col("k") - 1, F.lit(1))
    msw = F.greatest(F.col("within") / F.greatest(F.col("all_n") - F.col("k"), F.lit(1)), F.lit(1e-9))
    n0 = F.greatest((F.col("all_n") - F.col("mean_n")) / F.greatest(F.col("k") - 1, F.lit(1)), F.lit(1.0))
    rho = (msb - msw) / (msb + (n0 - 1) * msw + F.lit(1e-12))
    strength = F.when(rho > 0.001, F.greatest(1 / rho - 1, F.lit(1.0))).otherwise(F.lit(1000.0))
    g = g.crossJoin(F.broadcast(sums.select(F.coalesce(strength, F.lit(1000.0)).alias("strength"))))  # one row
    share = (F.col("poor") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))
    return g.withColumn("share", share)


def host_reputation(outcomes: DataFrame, z: float = Z) -> DataFrame:
    """One row per host: pages, poor pages, posterior share of poor pages and its lower bound."""
    hosts = (outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("poor").alias("poor"))
             .withColumn("domain", F.substring_index("host", ".", -2))
             .withColumn("suffix", F.substring_index("host", ".", -1)))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("poor").alias("poor"))
    suffixes = (domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("poor").alias("poor"))
                .withColumn("root", F.lit("")))
    root = (suffixes.groupBy("root")
            .agg(((F.sum("poor") + 1) / (F.sum("n") + 2)).alias("share")))
    suffixes = _shrunk(suffixes, "suffix", root, "root")
    domains = _shrunk(domains, "domain", suffixes, "suffix")
    hosts = _shrunk(hosts.drop("suffix"), "host", domains, "domain")
    size = F.col("n") + F.col("strength") + 1
    bound = F.col("share") - z * F.sqrt(F.col("share") * (1 - F.col("share")) / size)
    return hosts.select("host", "n", "poor", "share", F.greatest(bound, F.lit(0.0)).alias("lower_bound"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules=RULES,
               max_poor_share: float = MAX_POOR_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, poor_share) of every page.

    The longest fitting rule decides; else the page is blocked when its host's lower bound is above
    ``max_poor_share``. A null URL or one without ``://`` has an empty host, judged like any other.
    Repeated pages are judged each; an empty table gives no rows.
    """
    url = F.col("url")
    judged = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
              .join(reputation.select("host", "share", "lower_bound"), "host", "left"))
    own = F.when(F.col("lower_bound") > max_poor_share, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce(F.col("found.verdict"), own).alias("verdict"),
                         F.col("share").alias("poor_share"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL, from the rules and from how poor the pages of its host are."""
    pages = read_table(spark, base_dir, "pages")
    return judge_urls(pages, host_reputation(page_outcomes(pages)))
