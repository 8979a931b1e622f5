"""How people work together and over time: references, reviews, merge waits, sessions and levels of activity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import hours_between, month_start, week_start
from devpulse.runs import stored

REVIEWS = ("approved", "changes_requested", "commented")
#: '#' and digits, unless they follow a name and so mean another repository's number.
MENTION = r"(?<![A-Za-z0-9_.-])#0*([0-9]+)"
#: Nominal entries of a month's author sketch, as a power of two: exact up to 65,536 authors, then within about 1 %.
SKETCH_SIZE = 16
#: What another split of a repository's weeks must gain, in units of the logarithm of their number.
SPLIT_PENALTY = 3.0


def commit_references(commits: DataFrame, pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Pull requests and issues that commit messages mention by number in the same repository."""
    numbers = F.transform(F.regexp_extract_all("message", F.lit(MENTION), F.lit(1)), lambda number: number.try_cast("long"))
    mentions = commits.filter(F.col("message").contains("#")).select(
        F.col("sha").alias("commit_id"), "repo_id", F.explode(numbers).alias("target_number")).distinct()
    target = lambda rows, kind: rows.select(
        "repo_id", F.lit(kind[0]).alias("target_type"), F.col(kind[1]).alias("target_id"), F.col(kind[2]).alias("target_number"))
    targets = target(pull_requests, ("pull_request", "pr_id", "pr_number")).union(
        target(issues, ("issue", "issue_id", "issue_number"))).distinct()
    return mentions.join(targets, ["repo_id", "target_number"]).select(
        "commit_id", "repo_id", "target_type", "target_id", "target_number")


def pr_state_at_review(review_events: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Each review with the newest earlier snapshot of its pull request.

    Reviews and snapshots of a pull request are sorted together by time, and
    each review takes the last snapshot before it; one of the same time counts.
    """
    columns = ["event_id", "pr_id", "actor_login", "action", "acted_at"]
    reviews = review_events.filter(F.col("action").isin(*REVIEWS)).select(columns).distinct()
    newest = F.max(F.struct("ingested_at", "closed_at", "merged_at", "state"))
    snapshots = pull_requests.filter("updated_at IS NOT NULL").groupBy("pr_id", "updated_at").agg(newest.alias("newest")).select(
        "pr_id", F.col("updated_at").alias("at"), F.struct(
            F.col("updated_at").alias("snapshot_at"), "newest.state", F.col("newest.merged_at").isNotNull().alias("is_merged")).alias("snapshot"))
    both = snapshots.unionByName(reviews.withColumn("at", F.col("acted_at")), allowMissingColumns=True)
    in_order = Window.partitionBy("pr_id").orderBy("at", F.col("action").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(in_order)).filter("action IS NOT NULL").select(
        *columns, "snapshot.snapshot_at", "snapshot.state", "snapshot.is_merged")


def merge_time_curve(pull_requests: DataFrame) -> DataFrame:
    """Share of pull requests still unmerged after so many hours, per repository.

    A product-limit estimate: pull requests that are open or were closed unmerged
    count as waiting for as long as they were watched.
    """
    newest = F.max(F.struct("ingested_at", "updated_at", "merged_at", "closed_at", "created_at", "repo_id")).alias("newest")
    watched = pull_requests.groupBy("pr_id").agg(newest).select("newest.*").filter("created_at IS NOT NULL").select(
        "repo_id", hours_between("created_at", F.coalesce("merged_at", "closed_at", "ingested_at")).alias("hours"), "merged_at")
    times = watched.groupBy("repo_id", "hours").agg(F.count("*").alias("ended"), F.count("merged_at").alias("merged"))
    longer = Window.partitionBy("repo_id").orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("repo_id").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    return times.withColumn("at_risk", F.sum("ended").over(longer)).filter("merged > 0").select(
        "repo_id", "hours", "at_risk", "merged",
        F.product((F.col("at_risk") - F.col("merged")) / F.col("at_risk")).over(shorter).alias("share_unmerged"))


def author_work_sessions(commits: DataFrame, gap: str = "2 hours") -> DataFrame:
    """Commits of an author that each follow the one before within ``gap``, over all repositories.

    ``gap`` is an hour at least, so an author's commits of one clock hour always
    belong together. Sessions are found on one row per author and hour, which
    stay few for the busiest bot.
    """
    dated = commits.filter("author_login IS NOT NULL AND committed_at IS NOT NULL").select(
        "author_login", "committed_at", F.date_trunc("hour", "committed_at").cast("timestamp_ntz").alias("hour"), "sha", "repo_id")
    hours = dated.groupBy("author_login", "hour").agg(F.min("committed_at").alias("first"), F.max("committed_at").alias("last"))
    by_author = Window.partitionBy("author_login").orderBy("hour")
    pause = F.col("first") - F.lag("last").over(by_author)
    starts = F.when(pause.isNull() | (pause > F.expr(f"INTERVAL {gap}")), F.col("first"))
    sessions = hours.withColumn("starts", starts).select(
        "author_login", "hour", F.last("starts", ignorenulls=True).over(by_author).alias("started_at"))
    return dated.join(sessions, ["author_login", "hour"]).groupBy("author_login", "started_at").agg(
        F.max("committed_at").alias("ended_at"), F.count_distinct("sha").alias("commits"), F.count_distinct("repo_id").alias("repos"))


def authors_shared_between_months(commits: DataFrame) -> DataFrame:
    """Estimated commit authors of any two months, and of both.

    One sketch of each month's authors is stored; every pair is answered from
    two sketches, without reading commits again.
    """
    active = commits.filter("author_login IS NOT NULL AND committed_at IS NOT NULL")
    sketches = stored(active.groupBy(month_start("committed_at").alias("month")).agg(
        F.theta_sketch_agg("author_login", SKETCH_SIZE).alias("authors")), "month-authors")
    numbered = sketches.withColumn("number", F.year("month") * 12 + F.month("month"))
    later = F.explode(F.sequence(F.col("number") + 1, numbered.select(F.max("number") + 1).scalar()))
    side = lambda name: numbered.select(
        F.col("number").alias(f"number_{name}"), F.col("month").alias(f"month_{name}"), F.col("authors").alias(f"authors_{name}"))
    pairs = numbered.select(F.col("number").alias("number_a"), later.alias("number_b")).join(side("a"), "number_a").join(side("b"), "number_b")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select(
        "month_a", "month_b", estimate("authors_a").alias("est_a"), estimate("authors_b").alias("est_b"),
        estimate(F.theta_intersection("authors_a", "authors_b")).alias("est_shared"))


def best_splits(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to split a series so that its runs' squared deviations plus ``penalty`` per split are least.

    Works on twice the square root of the counts, whose variance does not
    depend on their level. Runs through all places for the last split.
    """
    y = 2 * np.sqrt(counts)
    total, squares = np.cumsum(np.r_[0, y]), np.cumsum(np.r_[0, y * y])
    best, last = np.zeros(len(y) + 1), np.zeros(len(y) + 1, int)
    best[0] = -penalty
    for end in range(1, len(y) + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        cost = best[:end] + np.maximum(spread, 0) + penalty
        # Rounding must not split a constant series: of nearly equal costs the longest last run counts.
        last[end] = np.flatnonzero(cost <= cost.min() + 1e-9)[0]
        best[end] = cost[last[end]]
    splits, end = [], len(y)
    while last[end] > 0:
        end = int(last[end])
        splits.append(end)
    return splits[::-1]


def commit_activity_shifts(commits: DataFrame) -> DataFrame:
    """Weeks in which a repository's number of commits rose or fell to a new level.

    Weeks run from the repository's first to the last complete one of the
    table. One group holds a repository's weekly counts, never its commits.
    """
    weekly = commits.filter("committed_at <= ingested_at").groupBy("repo_id", week_start("committed_at").alias("week")).agg(
        F.count_distinct("sha").alias("commits"))
    series = weekly.withColumn("newest", weekly.select(F.max("week")).scalar())

    def shifts(repo: pd.DataFrame) -> pd.DataFrame:
        first, newest = repo["week"].min(), repo["newest"].iloc[0]
        counts = np.zeros((newest - first).days // 7)
        place = ((repo["week"] - first).dt.days // 7).to_numpy()
        complete = place < len(counts)
        counts[place[complete]] = repo["commits"].to_numpy()[complete]
        splits = best_splits(counts, SPLIT_PENALTY * np.log(len(counts))) if len(counts) else []
        edges = [0, *splits, len(counts)]
        means = [counts[a:b].mean() for a, b in zip(edges, edges[1:])] if len(counts) else []
        return pd.DataFrame({
            "repo_id": np.full(len(splits), repo["repo_id"].iloc[0]), "week": first + pd.to_timedelta(7 * np.array(splits, int), unit="D"),
            "mean_before": np.array(means[:-1], float), "mean_after": np.array(means[1:], float)})

    return series.groupBy("repo_id").applyInPandas(shifts, "repo_id long, week timestamp_ntz, mean_before double, mean_after double")
