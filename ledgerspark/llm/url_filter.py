"""URL filtering by host rules and by host reputation.

Rules name a host and a path start and decide every url below them. Other urls
are judged by what is known of their host: labelled pages give each host a
share of good pages, which is shrunk towards its registered domain, the domain
towards its suffix, and the suffix towards all pages. How strongly, follows
from how much hosts, domains and suffixes differ (empirical Bayes with
beta-binomial priors). A url is blocked when even the upper bound of its host's
posterior share stays below ``min_good``. A host without labelled pages is judged
by its registered domain, or else its suffix, or else all pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules of the default filter: verdict by host and path start.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def with_domain(df: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of ``host``."""
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    long = last_two.isin(LONG_SUFFIXES)
    keep = F.when(long, 3).otherwise(2)
    return df.withColumns(
        {
            "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - keep + 1, F.lit(1)), keep), "."),
            "suffix": F.when(long, last_two).otherwise(F.element_at(labels, -1)),
        }
    )


def _strength(children: DataFrame) -> float:
    """How many pages the parent's share counts for, by the method of moments.

    ``children`` has ``n``, ``good`` and the parent's share ``prior``. Children
    that differ no more than chance explains give a strong prior.
    """
    p, n = F.col("prior"), F.col("n")
    s = children.agg(
        F.sum(n).alias("n"),
        F.count("*").alias("m"),
        F.sum(n * F.pow(F.col("good") / n - p, F.lit(2.0))).alias("spread"),
        F.sum(p * (1 - p)).alias("chance"),
        F.sum(n * p * (1 - p)).alias("within"),
    ).first()
    if not s["n"] or s["n"] <= s["m"]:
        return 10.0
    between = (s["spread"] - s["chance"]) / (s["n"] - s["m"])
    within = s["within"] / s["n"]
    return min(max(within / between - 1, 1.0), 1000.0) if between > 0 and within > 0 else 1000.0


def reputations(outcomes: DataFrame, z: float = 1.645) -> tuple[dict[str, DataFrame], tuple[float, float]]:
    """Posterior share of good pages, ``mean`` and ``upper``, by ``host``, ``domain`` and ``suffix``, and of all pages.

    ``outcomes`` has one row per labelled page: ``host`` and ``good`` (0 or 1);
    rows with a null in either are left out. Counts are added up per host before
    they move, so a host with most of the pages is one row like any other. All
    levels hold at most one row per host.
    """
    hosts = with_domain(
        outcomes.where("host is not null and good is not null")
        .groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    upper = overall + z * (overall * (1 - overall) / ((total["n"] or 0) + 3)) ** 0.5
    prior, above, levels = F.lit(overall), None, {}
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        rows = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        rows = rows.join(above, keys[:-1]) if above is not None else rows.withColumn("prior", prior)
        k = _strength(rows)
        a, b = F.col("good") + k * F.col("prior"), F.col("n") - F.col("good") + k * (1 - F.col("prior"))
        mean = a / (a + b)
        rows = rows.withColumns({"mean": mean, "upper": mean + z * F.sqrt(mean * (1 - mean) / (a + b + 1))})
        above = rows.select(*keys, F.col("mean").alias("prior"))
        levels[level] = rows.select(level, "mean", "upper")
    return levels, (overall, upper)


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, mean, upper`` of each distinct ``host``, from the narrowest level with labelled pages."""
    levels, (mean, upper) = reputations(outcomes)
    found, means, uppers = with_domain(hosts.select("host").distinct()), [], []
    for level in ("host", "domain", "suffix"):
        found = found.join(levels[level].toDF(level, f"{level}_mean", f"{level}_upper"), level, "left")
        means.append(f"{level}_mean")
        uppers.append(f"{level}_upper")
    return found.select(
        "host", F.coalesce(*means, F.lit(mean)).alias("mean"), F.coalesce(*uppers, F.lit(upper)).alias("upper")
    )


def filter_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None, min_good: float = 0.5
) -> DataFrame:
    """``page_id, host, path, rule, verdict, good_share`` of every page.

    ``pages`` needs ``page_id`` and ``url``. A url without ``://`` (or null) has
    an empty host and path and fits no rule. ``good_share`` is that of the host,
    or of what it is judged by.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = host_reputation(judged, outcomes).withColumnRenamed("mean", "good_share")
    hit = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    by_host = F.when(F.col("upper") < min_good, "block").otherwise("allow")
    return (
        judged.withColumn("hit", hit)
        .join(known, "host", "left")
        .select(
            "page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", by_host).alias("verdict"), "good_share"
        )
    )
