"""Allow or block web pages by fixed rules and by the reputation of their host.

Labelled pages are good or bad outcomes. A host with few of them says little,
so its rate is shrunk towards that of its registered domain, the domain's
towards its public suffix, and the suffix's towards all pages. At each level a
beta prior is fitted to how much the groups below really differ (empirical
Bayes); counts update it. A host without labelled pages has the prior alone. A host is blocked when even the upper bound of its
posterior good rate stays under a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import read_table, settle

# (verdict, host, path): fits the host and its subdomains where the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Suffixes of two labels under which names are registered.
SECOND_LEVEL = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.au", "org.uk")
LEVELS = ("suffix", "domain", "host")
GOOD_RATE = 0.5
BOUND_SDS = 1.645  # one-sided 95 %
MOST_PRIOR, LEAST_PRIOR = 1000.0, 1.0


def url_host(url: str) -> Column:
    """What follows the first ://, up to / ? # or the end, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_domain(pages: DataFrame) -> DataFrame:
    """Add the public suffix of the host and the domain registered under it."""
    last = F.substring_index("host", ".", -2)
    return pages.withColumn("suffix", F.when(last.isin(*SECOND_LEVEL), last).otherwise(F.substring_index("host", ".", -1))).withColumn(
        "domain", F.when(last.isin(*SECOND_LEVEL), F.substring_index("host", ".", -3)).otherwise(last)
    )


def matching_rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior good rate of each host: columns host, alpha and beta.

    `outcomes` has host, domain, suffix and good (0 or 1; null for pages without
    a label) of pages. A host without labels gets the prior that its domain gives,
    or its suffix where the domain has none either, and is never surer than that.
    """
    good, n = F.col("good"), F.col("n")
    counts = outcomes.groupBy("suffix", "domain", "host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n")
    )
    counts = settle(counts, "outcomes")
    overall = counts.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    known = None
    for depth in range(1, len(LEVELS) + 1):
        keys = LEVELS[:depth]
        own = counts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if known is None:
            own = own.withColumn("above", F.lit(overall)).withColumn("evidence", F.lit(MOST_PRIOR))
        else:  # the parent's rate without the group's own pages, so that none counts twice
            rest = F.col("alpha") - good, F.col("beta") - (n - good)
            own = own.join(known, list(keys[:-1])).select(
                *keys, "good", "n", (rest[0] / (rest[0] + rest[1])).alias("above"), (F.col("alpha") + F.col("beta")).alias("evidence")
            )
        # Method of moments: how far rates spread around their parents beyond chance.
        above = F.col("above")
        excess = F.sum((good - n * above) ** 2 - n * above * (1 - above))
        spread = own.agg(excess / F.nullif(F.sum(n * (n - 1) * above * (1 - above)), F.lit(0.0))).first()[0] or 0.0
        prior = min(MOST_PRIOR, max(LEAST_PRIOR, 1 / max(spread, 1e-9) - 1))
        weight = F.when(n == 0, F.least(F.lit(prior), F.col("evidence"))).otherwise(prior)
        alpha, beta = good + weight * above, n - good + weight * (1 - above)
        known = own.select(*keys, alpha.alias("alpha"), beta.alias("beta"))
    return known.select("host", "alpha", "beta")


def judge_pages(pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, good_rate and upper_bound of each page.

    `labels` has doc_id, quality and toxic of some pages; a page of quality 1
    that is not toxic counts as good. A fitting rule decides; otherwise the
    host's reputation does, which for hosts without labelled pages is that of
    their domain or suffix. Null urls and urls without :// have empty host and
    path. Null labels are left out; repeated pages keep their rows.
    """
    placed = with_domain(pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path")))
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    known = labels.select(F.col("doc_id").alias("page_id"), good.alias("good")).where("good is not null")
    hosts = reputations(placed.drop("path").join(known, "page_id", "left"))
    rate, n = F.col("alpha") / (F.col("alpha") + F.col("beta")), F.col("alpha") + F.col("beta")
    bound = F.least(F.lit(1.0), rate + BOUND_SDS * F.sqrt(rate * (1 - rate) / (n + 1)))
    rule, verdict = matching_rule(rules)
    learned = F.when(bound < GOOD_RATE, "block").otherwise("allow")
    return placed.join(hosts, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
        rate.alias("good_rate"), bound.alias("upper_bound"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every web page."""
    return judge_pages(read_table(spark, folder, "pages"), read_table(spark, folder, "labels"))
