"""URL filtering by a tree of path templates per host.

Paths become templates: numbers turn into ``{n}``, and level by level a
segment keeps its own branch only where the labelled pages below it are
good or bad at a rate that differs clearly from its siblings'; all other
siblings merge, whether words, numbers, slugs or hashes. A template is written
with ``*`` where its paths differ. A slash at the end makes no difference. A template is blocked when the smoothed share of
bad pages among its labelled pages reaches the threshold. Fixed rules for
hosts and path prefixes take precedence.

Null urls and urls without ``://`` have an empty host and path and form a
template of their own. Repeated rows are judged alike and each kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.runs import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _typed(path: Column, levels: int) -> Column:
    """Path segments with numbers as ``{n}``; those past ``levels`` form one."""
    segments = F.split(F.regexp_replace(F.trim(path, F.lit("/")), r"\d+", "{n}"), "/")
    tail = F.array_join(F.slice(segments, levels, F.greatest(F.size(segments), F.lit(1))), "/")
    return F.when(F.size(segments) > levels,
                  F.concat(F.slice(segments, 1, levels - 1), F.array(tail))).otherwise(segments)


def path_templates(counts: DataFrame, *, levels: int, z: float) -> DataFrame:
    """Merge sibling segments level by level unless their bad share stands out.

    ``counts`` has ``host``, ``segments``, ``labelled`` and ``bad``. A segment
    stands out when a two-proportion test against its siblings exceeds ``z``.
    Adds ``template``, the segments that lead to the row's leaf.
    """
    tree = counts.withColumn("template", F.array().cast("array<string>"))
    for level in range(1, levels + 1):
        tree = tree.withColumn("_segment", F.get("segments", F.lit(level - 1)))
        children = tree.groupBy("host", "template", "_segment").agg(
            F.sum("labelled").alias("_n"), F.sum("bad").alias("_b"))
        parents = children.groupBy("host", "template").agg(
            F.sum("_n").alias("_all_n"), F.sum("_b").alias("_all_b"))
        rest_n, rest_b = F.col("_all_n") - F.col("_n"), F.col("_all_b") - F.col("_b")
        pooled = F.col("_all_b") / F.col("_all_n")
        spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("_n") + 1 / rest_n))
        gap = F.abs(F.col("_b") / F.col("_n") - rest_b / rest_n)
        distinct = (
            children.join(parents, ["host", "template"])
            .filter((F.col("_n") > 0) & (rest_n > 0) & F.col("_segment").isNotNull())
            .filter(F.when((F.col("_n") > 0) & (rest_n > 0), (spread > 0) & (gap > z * spread)))
            .select("host", "template", "_segment", F.lit(True).alias("_own"))
        )
        step = F.when(F.col("_segment").isNull(), F.array().cast("array<string>")).otherwise(
            F.array(F.when(F.col("_own"), F.col("_segment")).otherwise("*")))
        tree = stored(
            tree.join(distinct, ["host", "template", "_segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("_segment", "_own"),
            "path-templates")
    return tree


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    key: str = "page_id",
    url: str = "url",
    bad: str | None = None,
    levels: int = 4,
    z: float = 2.58,
    prior_weight: float = 10.0,
    threshold: float = 0.5,
) -> DataFrame:
    """Verdict for every url: key, host, path, rule, verdict, template, bad_share.

    ``bad`` names a nullable column holding 1 for pages known to be bad and 0
    for good ones. Each template's share of bad pages is smoothed towards the
    share among all labelled pages, which counts as ``prior_weight`` pages.
    """
    label = F.col(bad).cast("int") if bad else F.lit(None).cast("int")
    parts = pages.select(
        F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), label.alias("_bad"),
    ).withColumn("segments", _typed(F.col("path"), levels))
    counts = stored(
        parts.groupBy("host", "segments").agg(
            F.count("_bad").alias("labelled"), F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad")),
        "url-paths")
    total = counts.agg(F.sum("bad"), F.sum("labelled")).first()
    prior = total[0] / total[1] if total[1] else 0.0

    tree = path_templates(counts, levels=levels, z=z)
    at_level = [F.get("segments", F.lit(level)) for level in range(levels)]
    written = F.array_join(F.array(*(F.when(F.min(s) == F.max(s), F.min(s)).when(F.min(s).isNotNull(), "*") for s in at_level)), "/")
    shares = tree.groupBy("host", "template").agg(
        ((F.sum("bad") + prior * prior_weight) / (F.sum("labelled") + prior_weight)).alias("bad_share"),
        F.concat(F.lit("/"), written).alias("written"))
    leaves = tree.join(shares, ["host", "template"]).select(
        "host", "segments", F.col("written").alias("template"), "bad_share")

    host, path = F.col("host"), F.col("path")
    ruled = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        ruled = F.when(rule.fits(host, path), found).otherwise(ruled)
    return (
        parts.join(leaves, ["host", "segments"], "left").withColumn("_ruled", ruled)
        .select(
            key, "host", "path", F.col("_ruled.rule").alias("rule"),
            F.coalesce("_ruled.verdict", F.when(F.col("bad_share") >= threshold, "block").otherwise("allow"))
            .alias("verdict"),
            "template", "bad_share")
    )
