"""Host reputation from labelled pages, by empirical Bayes.

Outcomes of labelled pages are counted per host, registered domain and
suffix.  A suffix's share of good pages is shrunk towards that of all pages,
a domain's towards its suffix, a host's towards its domain, each through a
beta prior whose strength is estimated from how much such shares differ.  A
host is blocked when the upper bound of its posterior share is too low, so
little evidence never blocks.  Explicit rules come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table

# Suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.mx", "com.tr", "gov.uk", "org.uk")

# Rules of the URL filter: verdict, host with its subdomains, start of the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

LEVELS = ["suffix", "domain", "host"]


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case), path, domain and suffix of ``url``; all empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.$", "")
    last = lambda n: F.substring_index(name, ".", -n)
    size = F.when(last(2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    return (pages.withColumns({"host": host, "path": part(2)})
            .withColumns({"suffix": F.when(size == 2, last(2)).otherwise(last(1)),
                          "domain": F.when(size == 2, last(3)).otherwise(last(2))}))


def with_rule(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add the longest rule that fits host and path, as ``rule`` (its text) and ``ruled`` (its verdict); null if none."""
    fits = [F.when(F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(path),
                   F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("ruled")))
            for verdict, host, path in rules]
    best = F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast("struct<rule:string,ruled:string>")
    return pages.withColumn("_rule", best).withColumns({"rule": F.col("_rule.rule"), "ruled": F.col("_rule.ruled")}).drop("_rule")


def _shrunk(groups: DataFrame, above: Column) -> DataFrame:
    """Replace good and n by the posterior's alpha and beta under a prior at share ``above``.

    The prior's strength follows from the method of moments: what the groups'
    shares differ beyond chance.  It stays between 2 and 1000 pages.
    """
    chance = F.sum(above * (1 - above))
    spread = F.sum(F.pow(F.col("good") - F.col("n") * above, 2) / F.col("n"))
    excess = (spread - chance) / F.sum((F.col("n") - 1) * above * (1 - above))
    strength = groups.where("n > 0").agg(F.greatest(F.lit(2.0), F.least(F.lit(1000.0), F.coalesce(
        F.when(excess > 0, 1 / excess - 1), F.lit(1000.0)))).alias("strength"))
    return groups.crossJoin(F.broadcast(strength)).withColumns({
        "alpha": F.col("good") + F.col("strength") * above,
        "beta": F.col("n") - F.col("good") + F.col("strength") * (1 - above)}).drop("strength")


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host of ``pages`` (page_id and url parts): posterior mean and deviation of its share of good pages.

    ``outcomes`` (page_id, good 0 or 1) may cover any part of the pages; a page
    with several counts as bad if one is.  Counts and each level's posterior
    are written once, as the levels below read them repeatedly.
    """
    good = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    hosts = (pages.join(good, "page_id", "left").groupBy(*LEVELS)
             .agg(F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"), F.count("good").cast("double").alias("n")))
    hosts = stored(hosts, "url_reputation", "hosts")
    total = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("above"))
    share = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    above = None
    for depth in range(1, len(LEVELS) + 1):
        keys = LEVELS[:depth]
        groups = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        groups = groups.crossJoin(F.broadcast(total)) if above is None else groups.join(above, keys[:-1])
        posterior = stored(_shrunk(stored(groups, "url_reputation", "groups"), F.col("above")), "url_reputation", keys[-1])
        above = posterior.select(*keys, share.alias("above"))
    size = F.col("alpha") + F.col("beta")
    return posterior.select("host", share.alias("reputation"),
                            F.sqrt(F.col("alpha") * F.col("beta") / (size * size * (size + 1))).alias("deviation"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]],
               least_good: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule and verdict (allow or block).

    Where no rule fits, a host is blocked if even the upper bound of its
    posterior share of good pages, ``deviations`` standard deviations above
    the mean, is below ``least_good``.  Urls without a host share one
    reputation.  Without outcomes everything that no rule blocks is allowed.
    Repeated rows are judged each, as one more page of their host; other
    columns are ignored; no rows give no verdicts.
    """
    judged = with_rule(with_url_parts(pages.select("page_id", "url")), rules)
    upper = F.col("reputation") + deviations * F.col("deviation")
    return judged.join(host_reputation(judged, outcomes), "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(upper < least_good, "block").otherwise("allow")).alias("verdict"), "reputation")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url; a page's outcome is good if its label says quality and not toxic."""
    labels = table(spark, data_dir, "labels").where("quality IS NOT NULL OR toxic IS NOT NULL")
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return judge_urls(table(spark, data_dir, "pages"), labels.select(F.col("doc_id").alias("page_id"), good.cast("int").alias("good")), RULES)
