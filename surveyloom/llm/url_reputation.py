"""Allow or block pages by their host's record, with rules for exceptions.

A host with few judged pages says little, so its rate of bad pages is shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards the rate of all pages. How strongly is learnt
from the spread at each level (empirical Bayes with beta-binomial priors). A host is blocked only if its rate is above the limit
with high probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyloom.llm.storage import new_folder, stored

LIMIT = 0.5          # share of bad pages above which a host is unwanted
CERTAINTY_SDS = 1.64  # the bound is so many standard deviations below the mean: 95 %
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1))


def domains(host: Column, shared_suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix. The suffix is the last label, or one of ``shared_suffixes``, names below which anyone can register."""
    suffix = F.substring_index(host, ".", -1)
    for name in sorted(shared_suffixes, key=len):
        suffix = F.when((host == name) | F.endswith(host, F.lit("." + name)), F.lit(name)).otherwise(suffix)
    parts = F.split(host, r"\.")
    kept = F.least(F.size(F.split(suffix, r"\.")) + 1, F.size(parts))
    return F.array_join(F.slice(parts, -kept, kept), "."), suffix


def _shrunk(groups: DataFrame, parent: Column) -> DataFrame:
    """``groups`` (pages, bad) with the mean and the strength of their posterior, given the parents' means.

    The strength of the prior, in pages, follows from how much more the groups' rates vary than chance explains (method of moments).
    """
    rate, spread = F.col("bad") / F.col("pages"), parent * (1 - parent)
    found = groups.agg(F.sum(F.col("pages") * F.pow(rate - parent, F.lit(2))).alias("seen"), F.sum(spread).alias("chance"),
                       F.sum(F.col("pages") * spread).alias("most")).first()
    extra = (found["seen"] or 0) - (found["chance"] or 0)
    between = min(max(extra / max((found["most"] or 0) - (found["chance"] or 0), 1e-9), 1e-4), 0.5)
    strength = F.lit(1 / between - 1)
    return groups.withColumn("mean", (parent * strength + F.col("bad")) / (strength + F.col("pages"))).withColumn("strength", strength + F.col("pages"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), shared_suffixes: Sequence[str] = ()) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate, bound) for every row of ``pages`` (page_id, url).

    ``outcomes`` (url, bad) are judged pages, bad = 1 or 0. ``rules`` are (verdict, "host/path") pairs: the longest whose host is the page's or above it,
    and whose path begins the page's, decides. Otherwise a page is blocked if ``bound``, the lower bound of its host's rate of bad
    pages, is over ``LIMIT``. A host without outcomes has its domain's rate, or its suffix's, or that of all pages.
    A null URL, or one without ``://``, has an empty host and path. Repeated rows are judged alike; without outcomes only rules block.
    """
    folder = new_folder(pages, "url_reputation")
    host, path = host_and_path(F.col("url"))
    seen = outcomes.where("bad IS NOT NULL").select(host.alias("host"), F.col("bad").cast("double").alias("bad"))
    hosts = seen.groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
    domain, suffix = domains(F.col("host"), shared_suffixes)
    hosts = stored(hosts.withColumn("domain", domain).withColumn("suffix", suffix), f"{folder}/hosts")
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = (total[0] + 0.5) / (total[1] + 1) if total[1] else 0.0

    up = F.lit(overall)
    levels = []
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(level, *([above] if above else [])).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if above:
            groups = groups.join(levels[-1].select(above, F.col("mean").alias("above")), above)
            up = F.col("above")
        groups = stored(groups, f"{folder}/groups_{level}")
        levels.append(stored(_shrunk(groups, up).select(level, "mean", "strength"), f"{folder}/{level}"))

    page_domain, page_suffix = domains(F.col("host"), shared_suffixes)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("domain", page_domain).withColumn("suffix", page_suffix)
    for level, table in zip(("suffix", "domain", "host"), levels):
        judged = judged.join(table.select(level, F.struct("mean", "strength").alias(f"at_{level}")), level, "left")
    judged = judged.withColumn("at", F.coalesce("at_host", "at_domain", "at_suffix", F.struct(F.lit(overall).alias("mean"), F.lit(1.0).alias("strength"))))
    mean = F.col("at")["mean"]
    judged = judged.withColumn("bound", mean - CERTAINTY_SDS * F.sqrt(mean * (1 - mean) / (F.col("at")["strength"] + 1)))

    rule, verdict = F.lit(None).cast("string"), F.when(F.col("bound") > LIMIT, "block").otherwise("allow")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit("/" + rest))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), mean.alias("bad_rate"), "bound")
