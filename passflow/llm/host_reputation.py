"""URL filtering by rules and by the reputation of hosts.

Rules decide first. A page that no rule fits is judged by its host: the good
and bad pages known of a host are shrunk towards its registered domain, the
domain towards its suffix, and the suffix towards the whole web (beta-binomial
priors whose strength is estimated from the data). A host is blocked only if
even the upper bound of its share of good pages is below the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels under which domains are registered, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    ``rules`` are (verdict, host and path start), such as ("allow", "org/").
    A rule fits its host and all subdomains.
    """
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add ``domain`` and ``suffix`` to rows with ``host``."""
    labels = F.split(F.regexp_replace("host", r"^.*@|:\d*$|\.$", ""), r"\.")
    country = (F.length(F.element_at("labels", -1)) == 2) & (F.size("labels") > 2)
    two = country & F.try_element_at("labels", F.lit(-2)).isin(*SECOND_LEVEL)
    width = F.when(two, 2).otherwise(1)
    part = lambda n: F.array_join(F.slice("labels", F.greatest(F.lit(1), F.size("labels") - n + 1), n), ".")
    return hosts.withColumn("labels", labels).withColumn("suffix", part(width)).withColumn("domain", part(width + 1)).drop("labels")


def prior_strength(groups: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """How many pages a prior counts for, from how much the groups' good shares differ.

    The variance between groups beyond what chance gives is the intra-class
    correlation r, and a beta prior of strength 1/r - 1 has it. One row comes
    to the driver.
    """
    share = F.col("good") / F.col("pages")
    s = groups.where("pages > 0").agg(
        F.count(F.lit(1)).alias("g"),
        F.sum("pages").alias("n"),
        F.sum("good").alias("good"),
        F.sum(F.col("pages") * F.col("pages")).alias("squares"),
        F.sum(F.col("good") * share).alias("between"),
        F.sum(F.col("good") * (1 - share)).alias("within"),
    ).first()
    if not s.g or s.g < 2 or s.n <= s.g:
        return most
    between = (s.between - s.good * s.good / s.n) / (s.g - 1)
    within = s.within / (s.n - s.g)
    size = (s.n - s.squares / s.n) / (s.g - 1)
    spread = between + (size - 1) * within
    r = (between - within) / spread if spread > 0 else 0.0
    return min(most, max(least, 1 / r - 1)) if r > 0 else most


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """The posterior share of good pages of each host in ``outcomes``.

    ``outcomes`` has host, good and pages (counts). Returns host, reputation
    (posterior mean) and best_case (its upper bound, ``z`` deviations up).
    Hosts without known pages get their domain's, suffix's or the overall mean.
    """
    hosts = stored(
        with_domain(outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))), "hosts"
    )
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
    domains = total(hosts, "suffix", "domain")
    suffixes = total(domains, "suffix")
    overall = suffixes.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    mean = (1 + (overall.good or 0)) / (2 + (overall.pages or 0))
    suffix_k, domain_k, host_k = (prior_strength(level) for level in (suffixes, domains, hosts))

    def prior(mean: Column, k: float, level: str) -> Column:
        """A level's mean without the group that it is the prior of, whose pages would count twice."""
        return (mean * k + F.col(f"{level}_good") - F.col("good")) / (k + F.col(f"{level}_pages") - F.col("pages"))

    suffixes = suffixes.toDF("suffix", "suffix_good", "suffix_pages")
    domains = domains.join(suffixes, "suffix").select(
        "suffix", "domain", prior(F.lit(mean), suffix_k, "suffix").alias("suffix_mean"), F.col("good").alias("domain_good"), F.col("pages").alias("domain_pages")
    )
    m = F.col("reputation")
    return (
        hosts.join(domains, ["suffix", "domain"])
        .withColumn("domain_mean", prior(F.col("suffix_mean"), domain_k, "domain"))
        .withColumn("reputation", (F.col("domain_mean") * host_k + F.col("good")) / (F.col("pages") + host_k))
        .select("host", "reputation", (m + z * F.sqrt(m * (1 - m) / (F.col("pages") + host_k + 1))).alias("best_case"))
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], least_good: float = 0.5) -> DataFrame:
    """Judge each page's url.

    ``pages`` has page_id and url; ``outcomes`` has host, good and pages for
    hosts with known pages. Returns page_id, host, path, rule, verdict (allow
    or block), and the host's reputation and best_case (null if nothing is
    known of it; such pages are allowed). A null url, or one without ``://``,
    has an empty host and path and fits no rule. Repeated rows are each judged.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = found.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = stored(host_reputation(outcomes), "reputation")
    judged = F.when(F.col("best_case") < least_good, "block").otherwise("allow")
    return found.join(known, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", judged).alias("verdict"),
        "reputation",
        "best_case",
    )


def longest_passage(text: Column, breaks: str) -> Column:
    """A key for the longest run of text between breaks, by its letters alone; null if it has none."""
    runs = F.split(text, breaks)
    longest = F.array_max(F.transform(runs, lambda x: F.struct(F.length(x).alias("n"), x.alias("run"))))["run"]
    letters = F.regexp_replace(longest, r"&#?\w+;|[^\p{L}&]+|&", "")
    return F.when(F.length(letters) > 0, F.xxhash64(letters))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Known good and bad pages per host, from labelled documents that the pages show.

    A page shows a document if their longest passages have the same letters.
    A document is good if its quality is 1 and it isn't toxic. Copies are
    counted before the join, so it gets one row for each passage and host.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min(good.cast("int")).alias("good"))
    passages = (
        documents.select("doc_id", longest_passage(F.col("text"), r"\n").alias("passage"))
        .where("passage is not null")
        .join(marked, "doc_id")
        .groupBy("passage")
        .agg(F.avg("good").alias("good"))
    )
    shown = (
        pages.select(url_host(F.col("url")).alias("host"), longest_passage(F.col("html"), r"<[^>]*>").alias("passage"))
        .groupBy("host", "passage")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    hosts = shown.join(passages, "passage", "left")
    known = F.when(F.col("good").isNotNull(), F.col("pages")).otherwise(0)
    return hosts.select("host", (F.coalesce("good", F.lit(0.0)) * known).alias("good"), known.cast("double").alias("pages"))
