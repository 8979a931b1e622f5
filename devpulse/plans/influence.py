"""Whose reviews count most: reviewers ranked by the people whose work they review."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.plans.collaboration import REVIEWS
from devpulse.runs import stored

#: Part of its influence that an author passes on to reviewers.
PASSED_ON = 0.85
#: Steps that the next starting point is mixed from.
STEPS_MIXED = 5


def review_links(review_events: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """How many pull requests of each author each other person reviewed."""
    newest = F.max(F.struct("ingested_at", "updated_at", "author_login"))
    authors = pull_requests.groupBy("pr_id").agg(newest["author_login"].alias("author")).filter("author IS NOT NULL")
    reviews = review_events.filter(F.col("action").isin(*REVIEWS) & F.col("actor_login").isNotNull()).select(
        "pr_id", F.col("actor_login").alias("reviewer")).distinct()
    return reviews.join(authors, "pr_id").filter("author != reviewer").groupBy("author", "reviewer").agg(F.count("*").alias("prs"))


def _mixture(products: np.ndarray) -> np.ndarray:
    """Parts, 1 in total, in which several steps' changes cancel out best, from the changes' scalar products."""
    size = np.sqrt(np.diag(products))
    parts = np.linalg.lstsq(products / np.outer(size, size), 1 / size, rcond=1e-12)[0] / size
    return parts / parts.sum()


def reviewer_influence(review_events: DataFrame, pull_requests: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Everyone who reviews or is reviewed, with the pull requests they reviewed and their influence.

    Authors share most of their influence among their reviewers, by the number of
    pull requests reviewed; the rest, and that of people whom nobody reviews, goes
    to everyone alike. Steps are repeated until the result is within ``tolerance``
    of its final value, all people together. Small groups that only review each
    other would take over a hundred plain steps, so each step starts from the
    mixture of the last ones that changes least; only sums reach the driver. Each
    step is written, so a lost executor never costs more than one.
    """
    links = stored(review_links(review_events, pull_requests), "review-links")
    given = links.groupBy("author").agg(F.sum("prs").alias("given"))
    shares = stored(links.join(given, "author").select(
        "author", "reviewer", (PASSED_ON * F.col("prs") / F.col("given")).alias("share")), "review-shares")
    done = links.groupBy(F.col("reviewer").alias("login")).agg(F.sum("prs").alias("reviewed_prs"))
    people = stored(links.select(F.col("author").alias("login")).union(links.select("reviewer")).distinct().join(
        done, "login", "left").join(given.withColumnRenamed("author", "login"), "login", "left").select(
        "login", F.coalesce("reviewed_prs", F.lit(0)).alias("reviewed_prs"), F.col("given").isNotNull().alias("is_reviewed")), "people")
    everyone, reviewed = people.agg(F.count("*"), F.count_if("is_reviewed")).first()
    if not everyone:
        return people.select("login", "reviewed_prs", F.lit(0.0).alias("influence"))

    none = F.array().cast("array<double>")
    state = people.select("*", F.lit(1.0 / everyone).alias("start"), none.alias("results"), none.alias("changes"))
    reviewed, steps = reviewed / everyone, 0
    while True:
        passed = shares.join(state.select(F.col("login").alias("author"), "start"), "author").groupBy(
            F.col("reviewer").alias("login")).agg(F.sum(F.col("share") * F.col("start")).alias("passed"))
        result = F.coalesce("passed", F.lit(0.0)) + F.lit((1 - PASSED_ON * reviewed) / everyone)
        newest_first = lambda value, before: F.slice(F.concat(F.array(value), before), 1, STEPS_MIXED).alias(before)
        state = stored(state.join(passed, "login", "left").select(
            *people.columns, newest_first(result, "results"), newest_first(result - F.col("start"), "changes")), "influence")
        steps = min(steps + 1, STEPS_MIXED)
        change, of_reviewed, products = state.agg(
            F.sum(F.abs(F.col("changes")[0])), F.array(*[F.sum(F.when(F.col("is_reviewed"), F.col("results")[i])) for i in range(steps)]),
            F.array(*[F.sum(F.col("changes")[i] * F.col("changes")[j]) for i in range(steps) for j in range(steps)])).first()
        if change * PASSED_ON <= tolerance * (1 - PASSED_ON):
            return state.select("login", "reviewed_prs", F.col("results")[0].alias("influence"))
        parts = _mixture(np.reshape(products, (steps, steps)))
        reviewed = float(parts @ np.array(of_reviewed))
        mixed = sum((F.col("results")[i] * float(part) for i, part in enumerate(parts)), F.lit(0.0))
        state = state.withColumn("start", mixed)
