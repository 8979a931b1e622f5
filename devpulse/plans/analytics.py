"""Activity analyses beyond the star schema: trends, people and backlogs.

Each analysis reduces raw activity to small per-key rollups before any
window or join: per (repo, author), per (repo, month), per (author, day).
A hot repository or a busy bot then costs one partial aggregate per task,
and every window runs over a bounded partition (an author's active days, a
repository's months or its distinct per-author commit counts) or behind a
per-task top-k limit, never over raw commit rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import (
    hours_between,
    month_start,
    percent_text,
    pr_size,
    split_labels,
    week_start,
)
from devpulse.operators.latest import latest_issues, latest_pull_requests, newest_repositories
from devpulse.operators.topk import top_k_per_group


def _sorted_join(values: Column) -> Column:
    """Distinct values collected into a set, sorted, joined by ','."""
    return F.array_join(F.array_sort(values), ",")


def _normalised_email(c: str = "author_email") -> Column:
    return F.lower(F.trim(F.col(c)))


def _distinct_commits_with_login(commits: DataFrame) -> DataFrame:
    """One row per (sha, repo_id) among commits with a login.

    When one commit carries different logins across its rows, the smallest
    login is kept so the choice is repeatable.
    """
    return (
        commits.filter(F.col("author_login").isNotNull())
        .groupBy("sha", "repo_id")
        .agg(F.min("author_login").alias("author_login"))
    )


# ------------------------------------------------------------------ requests


def recent_per_repo(pull_requests: DataFrame, n: int = 500) -> DataFrame:
    """Per repo, the ``n`` most recently updated pull requests, any state."""
    latest = latest_pull_requests(
        pull_requests, ["repo_id", "pr_id", "pr_number", "updated_at", "state"]
    )
    ranked = top_k_per_group(
        latest,
        ["repo_id"],
        [F.col("updated_at").desc_nulls_last(), F.col("pr_id").desc()],
        n,
    )
    return ranked.select("repo_id", "pr_id", "pr_number", "updated_at", "state", "rank")


# ------------------------------------------------------------------ people


def first_time_contributors(commits: DataFrame) -> DataFrame:
    """New and active commit authors per repository and month."""
    dated = commits.filter(
        F.col("author_login").isNotNull() & F.col("committed_at").isNotNull()
    ).withColumn("month", month_start("committed_at"))
    per_author = dated.groupBy("repo_id", "author_login").agg(
        F.min("month").alias("first_month"), F.collect_set("month").alias("months")
    )
    return (
        per_author.select("repo_id", "first_month", F.explode("months").alias("month"))
        .groupBy("repo_id", "month")
        .agg(
            F.count_if(F.col("month") == F.col("first_month")).alias("new_authors"),
            F.count("*").alias("active_authors"),
        )
        .filter(F.col("new_authors") > 0)
    )


def contributor_concentration(commits: DataFrame) -> DataFrame:
    """How much of each repository's commits its top authors make.

    No step holds all authors of a repository in one task: totals are plain
    aggregates, the top five come from a window group limit, and the number
    of authors needed for half of the commits is read off a histogram of
    per-author commit counts (how many authors have each count), which has
    far fewer rows than there are authors.
    """
    per_author = (
        _distinct_commits_with_login(commits)
        .groupBy("repo_id", "author_login")
        .agg(F.count("*").alias("n"))
    )
    totals = per_author.groupBy("repo_id").agg(
        F.count("*").alias("authors"),
        F.sum("n").alias("commits"),
        F.max("n").alias("top_n"),
    )
    top5 = (
        top_k_per_group(per_author, ["repo_id"], [F.col("n").desc(), F.col("author_login")], 5)
        .groupBy("repo_id")
        .agg(F.sum("n").alias("top5_n"))
    )
    by_count = (
        per_author.groupBy("repo_id", "n")
        .agg(F.count("*").alias("m"))
        .withColumn("mass", F.col("n") * F.col("m"))
    )
    w = Window.partitionBy("repo_id").orderBy(F.col("n").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = by_count.select(
        "repo_id",
        "n",
        (F.sum("m").over(w) - F.col("m")).alias("authors_before"),
        (F.sum("mass").over(w) - F.col("mass")).alias("commits_before"),
        F.sum("mass").over(w).alias("commits_through"),
    )
    # Within the first count level that reaches half, j more authors of that
    # count are needed: the smallest j with 2 * (before + j * n) >= commits.
    half = running.join(totals.select("repo_id", "commits"), "repo_id").filter(
        (F.col("commits_before") * 2 < F.col("commits"))
        & (F.col("commits_through") * 2 >= F.col("commits"))
    ).groupBy("repo_id").agg(
        F.min(
            F.col("authors_before")
            + F.ceil((F.col("commits") - 2 * F.col("commits_before")) / (2 * F.col("n")))
        ).cast("long").alias("authors_for_half")
    )
    return totals.join(top5, "repo_id").join(half, "repo_id").select(
        "repo_id",
        "authors",
        "commits",
        (F.col("top_n") / F.col("commits")).alias("top_author_share"),
        (F.col("top5_n") / F.col("commits")).alias("top5_share"),
        "authors_for_half",
    )


def bot_commit_share(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Share of each repository's commits made by logins listed as bots."""
    bots = (
        contributors.filter(
            (F.col("contributor_type") == "Bot") & F.col("contributor_login").isNotNull()
        )
        .select(F.col("contributor_login").alias("author_login"))
        .distinct()
        .withColumn("is_bot", F.lit(True))
    )
    per_author = commits.groupBy("repo_id", "author_login").agg(F.count("*").alias("n"))
    return (
        per_author.join(bots, "author_login", "left")
        .groupBy("repo_id")
        .agg(
            F.sum("n").alias("commits"),
            F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)).alias("bot_commits"),
        )
        .withColumn("bot_share", F.col("bot_commits") / F.col("commits"))
    )


def cross_repo_contributors(contributors: DataFrame) -> DataFrame:
    """Logins listed as contributors of two or more repositories."""
    listed = contributors.filter(F.col("contributor_login").isNotNull())
    totals = (
        listed.select("repo_id", "contributor_login", "contributions")
        .distinct()
        .groupBy("contributor_login")
        .agg(
            F.count_distinct("repo_id").alias("repos"),
            F.sum("contributions").cast("long").alias("total_contributions"),
        )
        .filter(F.col("repos") >= 2)
    )
    types = (
        listed.filter(F.col("contributor_type").isNotNull())
        .groupBy("contributor_login")
        .agg(_sorted_join(F.collect_set("contributor_type")).alias("types"))
    )
    return totals.join(types, "contributor_login", "left").select(
        "contributor_login",
        "repos",
        "total_contributions",
        F.coalesce(F.col("types"), F.lit("")).alias("types"),
    )


def users_with_multiple_emails(commits: DataFrame) -> DataFrame:
    """Logins seen with two or more emails, ignoring case and spaces."""
    return (
        commits.filter(F.col("author_login").isNotNull() & F.col("author_email").isNotNull())
        .withColumn("email", _normalised_email())
        .groupBy("author_login")
        .agg(
            F.count_distinct("email").alias("emails"),
            F.count("*").alias("commits"),
            _sorted_join(F.collect_set("email")).alias("email_list"),
        )
        .filter(F.col("emails") >= 2)
    )


def unlinked_commit_emails(commits: DataFrame) -> DataFrame:
    """Emails of commits without a login, with the logins the email has elsewhere."""
    unlinked = F.col("author_login").isNull()
    return (
        commits.filter(F.col("author_email").isNotNull())
        .withColumn("email", _normalised_email())
        .groupBy("email")
        .agg(
            F.count_if(unlinked).alias("unlinked_commits"),
            F.count_distinct(F.when(unlinked, F.col("repo_id"))).alias("repos"),
            _sorted_join(F.collect_set("author_login")).alias("known_logins"),
        )
        .filter(F.col("unlinked_commits") > 0)
    )


def shared_commits_across_repos(commits: DataFrame) -> DataFrame:
    """Commits whose sha appears in two or more repositories."""
    return (
        commits.groupBy("sha")
        .agg(
            F.count_distinct("repo_id").alias("repos"),
            F.min("repo_id").alias("first_repo_id"),
            F.count("*").alias("rows"),
        )
        .filter(F.col("repos") >= 2)
    )


def contributors_without_commits(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Listed human contributors of a repository with no commit there."""
    humans = (
        contributors.filter(
            (F.col("contributor_type") == "User") & F.col("contributor_login").isNotNull()
        )
        .groupBy("repo_id", "contributor_login")
        .agg(F.max("contributions").alias("contributions"))
    )
    committers = (
        commits.filter(F.col("author_login").isNotNull())
        .select("repo_id", F.col("author_login").alias("contributor_login"))
        .distinct()
    )
    return humans.join(committers, ["repo_id", "contributor_login"], "left_anti")


def longest_commit_streak(commits: DataFrame) -> DataFrame:
    """Each author's longest run of consecutive days with a commit.

    Days are grouped into runs by subtracting each day's rank from it
    (consecutive days share the difference); the window only ever sees one
    author's distinct days.
    """
    days = (
        commits.filter(F.col("author_login").isNotNull() & F.col("committed_at").isNotNull())
        .groupBy("author_login", F.col("committed_at").cast("date").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    w = Window.partitionBy("author_login").orderBy("day")
    runs = (
        days.withColumn("run", F.date_sub("day", F.row_number().over(w)))
        .groupBy("author_login", "run")
        .agg(F.min("day").alias("start"), F.count("*").alias("length"), F.sum("n").alias("n"))
    )
    return runs.groupBy("author_login").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        F.max_by("start", F.struct(F.col("length"), -F.unix_date("start"))).alias("streak_start"),
        F.sum("n").alias("total_commits"),
    )


def top_contributors_per_repo(commits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commit authors with most distinct commits in each repository."""
    per_author = (
        _distinct_commits_with_login(commits)
        .groupBy("repo_id", "author_login")
        .agg(F.count("*").alias("commits"))
    )
    totals = per_author.groupBy("repo_id").agg(F.sum("commits").alias("repo_total"))
    ranked = top_k_per_group(
        per_author, ["repo_id"], [F.col("commits").desc(), F.col("author_login").asc()], k
    ).join(totals, "repo_id")
    return ranked.select(
        "repo_id",
        "author_login",
        "commits",
        (F.col("commits") / F.col("repo_total")).alias("share"),
        "rank",
    )


# ------------------------------------------------------------------ activity over time


def daily_active_authors(commits: DataFrame) -> DataFrame:
    """Commits, distinct authors and distinct repositories per calendar day."""
    return (
        commits.filter(F.col("committed_at").isNotNull())
        .groupBy(F.col("committed_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("commits"),
            F.count_distinct("author_login").alias("authors"),
            F.count_distinct("repo_id").alias("repos"),
        )
    )


def weekly_commit_counts(commits: DataFrame) -> DataFrame:
    """Commits, distinct shas and distinct authors per repository and week."""
    return (
        commits.filter(F.col("committed_at").isNotNull())
        .groupBy("repo_id", week_start("committed_at").alias("week"))
        .agg(
            F.count("*").alias("commits"),
            F.count_distinct("sha").alias("distinct_commits"),
            F.count_distinct("author_login").alias("authors"),
        )
    )


def _bucket_counts(sources: list[tuple[DataFrame, str, Column]], bucket: str) -> DataFrame:
    """Count rows per (repo_id, bucket) for each measure and lay them side by side.

    Each source is ``(rows, measure, bucket_expr)``; rows with a NULL bucket
    are not counted. Sources are counted before the union, so only one row
    per repo, bucket and measure is shuffled into the final grouping.
    """
    counted = [
        df.select("repo_id", expr.alias(bucket))
        .filter(F.col(bucket).isNotNull())
        .groupBy("repo_id", bucket)
        .agg(F.count("*").alias("n"))
        .withColumn("measure", F.lit(measure))
        for df, measure, expr in sources
    ]
    long = reduce(DataFrame.unionByName, counted)
    measures = [m for _, m, _ in sources]
    return long.groupBy("repo_id", bucket).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).alias(m)
            for m in measures
        ]
    )


def monthly_repo_activity(
    commits: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Commits, pull requests opened and merged, issues opened and closed per month."""
    prs = latest_pull_requests(pull_requests, ["repo_id", "created_at", "merged_at"])
    return _bucket_counts(
        [
            (commits, "commits", month_start("committed_at")),
            (prs, "prs_opened", month_start("created_at")),
            (prs, "prs_merged", month_start("merged_at")),
            (issues, "issues_opened", month_start("created_at")),
            (issues, "issues_closed", month_start("closed_at")),
        ],
        "month",
    )


def pr_throughput_by_week(pull_requests: DataFrame) -> DataFrame:
    """Pull requests opened, merged and closed unmerged per repository and week."""
    prs = latest_pull_requests(pull_requests, ["repo_id", "created_at", "merged_at", "closed_at"])
    unmerged = prs.filter(F.col("merged_at").isNull())
    return _bucket_counts(
        [
            (prs, "opened", week_start("created_at")),
            (prs, "merged", week_start("merged_at")),
            (unmerged, "closed_unmerged", week_start("closed_at")),
        ],
        "week",
    )


def pr_size_distribution(pull_requests: DataFrame) -> DataFrame:
    """Pull requests per repository and size bucket, with the share merged."""
    prs = latest_pull_requests(pull_requests, ["repo_id", "additions", "deletions", "merged_at"])
    return (
        prs.groupBy("repo_id", pr_size("additions", "deletions").alias("pr_size"))
        .agg(
            F.count("*").alias("prs"),
            F.count_if(F.col("merged_at").isNotNull()).alias("merged"),
        )
        .withColumn("merged_share", F.col("merged") / F.col("prs"))
    )


def merge_time_by_size(pull_requests: DataFrame, repos: DataFrame) -> DataFrame:
    """Mean and longest hours to merge per primary language and size bucket."""
    needed = ["repo_id", "created_at", "merged_at", "additions", "deletions"]
    merged = latest_pull_requests(pull_requests, needed).filter(F.col("merged_at").isNotNull())
    hours = hours_between("created_at", "merged_at")
    per_repo = merged.groupBy("repo_id", pr_size("additions", "deletions").alias("pr_size")).agg(
        F.count("*").alias("n"),
        F.sum(hours).alias("hours_sum"),
        F.count(hours).alias("hours_n"),
        F.max(hours).alias("hours_max"),
    )
    language = newest_repositories(repos, "language")
    return (
        per_repo.join(language, "repo_id", "left")
        .groupBy("language", "pr_size")
        .agg(
            F.sum("n").alias("merged_prs"),
            F.try_divide(F.sum("hours_sum").cast("double"), F.sum("hours_n")).alias("avg_hours_to_merge"),
            F.max("hours_max").alias("max_hours_to_merge"),
        )
    )


def stale_open_pull_requests(
    pull_requests: DataFrame,
    repos: DataFrame,
    as_of: str = "2026-01-01 00:00:00",
    days: int = 30,
) -> DataFrame:
    """Open pull requests not updated for ``days`` days before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    needed = ["pr_id", "repo_id", "author_login", "updated_at", "state", "closed_at"]
    stale = latest_pull_requests(pull_requests, needed).filter(
        (F.col("state") == "open")
        & F.col("closed_at").isNull()
        & (F.col("updated_at") <= F.timestamp_add("DAY", F.lit(-days), ref))
    )
    names = newest_repositories(repos, "full_name")
    return stale.join(names, "repo_id", "left").select(
        "pr_id",
        "repo_id",
        "full_name",
        "author_login",
        "updated_at",
        F.datediff(ref.cast("date"), F.col("updated_at").cast("date")).cast("long").alias(
            "idle_days"
        ),
    )


def pr_state_transitions(pull_requests: DataFrame) -> DataFrame:
    """Pull requests whose (state, merged) combination changed between snapshots."""
    order = F.struct("ingested_at", "updated_at", "state", "merged_at", "repo_id")
    combo = F.struct("state", F.col("merged_at").isNull().alias("unmerged"))
    snap = F.struct("state", "merged_at", "repo_id")
    per_pr = pull_requests.groupBy("pr_id").agg(
        F.count("*").alias("snapshots"),
        F.min(combo).alias("lo"),
        F.max(combo).alias("hi"),
        F.min_by(snap, order).alias("first"),
        F.max_by(snap, order).alias("last"),
    )
    return per_pr.filter(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "pr_id",
        F.col("last.repo_id").alias("repo_id"),
        "snapshots",
        F.col("first.state").alias("first_state"),
        F.col("last.state").alias("last_state"),
        (F.col("first.merged_at").isNull() & F.col("last.merged_at").isNotNull()).alias(
            "became_merged"
        ),
    )


# ------------------------------------------------------------------ issues


def _labelled(issues: DataFrame) -> DataFrame:
    needed = ["issue_id", "repo_id", "created_at", "closed_at", "labels"]
    return latest_issues(issues, needed).withColumn(
        "label", F.explode(F.array_distinct(split_labels("labels")))
    )


def issue_label_counts(issues: DataFrame) -> DataFrame:
    """Issues and open issues per repository and label."""
    return _labelled(issues).groupBy("repo_id", "label").agg(
        F.count("*").alias("issues"),
        F.count_if(F.col("closed_at").isNull()).alias("open_issues"),
    )


def issue_close_time_by_label(issues: DataFrame) -> DataFrame:
    """Mean and longest hours to close issues, per label."""
    hours = hours_between("created_at", "closed_at")
    return (
        _labelled(issues)
        .filter(F.col("closed_at").isNotNull())
        .groupBy("label")
        .agg(
            F.count("*").alias("closed_issues"),
            F.avg(hours).alias("avg_hours_to_close"),
            F.max(hours).alias("max_hours_to_close"),
        )
    )


def issue_backlog_by_month(issues: DataFrame) -> DataFrame:
    """Open-issue backlog per repository at each month's end, gaps included.

    Months run from a repository's first created month to its last created
    or closed month. Closes dated before that range still reduce the
    backlog, so the running sums start at the earliest month seen.
    """
    latest = latest_issues(issues, ["repo_id", "created_at", "closed_at"])
    counts = _bucket_counts(
        [
            (latest, "opened", month_start("created_at")),
            (latest, "closed", month_start("closed_at")),
        ],
        "month",
    )
    bounds = counts.groupBy("repo_id").agg(
        F.min("month").alias("earliest"),
        F.min(F.when(F.col("opened") > 0, F.col("month"))).alias("first_created"),
        F.max("month").alias("last_month"),
    ).filter(F.col("first_created").isNotNull())
    months = bounds.select(
        "repo_id",
        "first_created",
        F.explode(
            F.sequence(
                F.col("earliest").cast("date"),
                F.col("last_month").cast("date"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("day"),
    ).withColumn("month", F.col("day").cast("timestamp_ntz"))
    w = Window.partitionBy("repo_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(counts, ["repo_id", "month"], "left").select(
        "repo_id",
        "month",
        "first_created",
        F.coalesce(F.col("opened"), F.lit(0).cast("long")).alias("opened"),
        F.coalesce(F.col("closed"), F.lit(0).cast("long")).alias("closed"),
    )
    return (
        filled.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(w))
        .filter(F.col("month") >= F.col("first_created"))
        .select("repo_id", "month", "opened", "closed", "backlog")
    )


# ------------------------------------------------------------------ repos


def repo_leaderboard_by_language(repos: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-starred repositories of each primary language."""
    ranked = top_k_per_group(
        repos.filter(F.col("language").isNotNull() & F.col("stargazers_count").isNotNull()),
        ["language"],
        [F.col("stargazers_count").desc(), F.col("repo_id").asc()],
        k,
    )
    return ranked.select(
        "language", "rank", "repo_id", "full_name", F.col("stargazers_count").alias("stars")
    )


# ------------------------------------------------------------------ health


def weekend_commit_share(commits: DataFrame) -> DataFrame:
    """Per repository: dated commits, those made on a Saturday or Sunday, and their share.

    A high share marks projects carried by volunteers in their spare time.
    """
    dated = commits.filter(F.col("committed_at").isNotNull())
    weekend = F.dayofweek(F.col("committed_at").cast("date")).isin(1, 7)
    return (
        dated.groupBy("repo_id")
        .agg(F.count("*").alias("commits"), F.count_if(weekend).alias("weekend_commits"))
        .withColumn("weekend_share", F.col("weekend_commits") / F.col("commits"))
    )


def pr_merge_rate_by_author(pull_requests: DataFrame) -> DataFrame:
    """Per pull-request author: opened, merged, merge rate and mean hours to merge.

    Latest snapshots only; the rate is text as in the repository activity
    report ('66.7%', '0%').
    """
    prs = latest_pull_requests(pull_requests, ["author_login", "created_at", "merged_at"])
    merged = F.col("merged_at").isNotNull()
    return (
        prs.filter(F.col("author_login").isNotNull())
        .groupBy("author_login")
        .agg(
            F.count("*").alias("prs_opened"),
            F.count_if(merged).alias("prs_merged"),
            F.avg(F.when(merged, hours_between("created_at", "merged_at"))).alias(
                "avg_hours_to_merge"
            ),
        )
        .select(
            "author_login",
            "prs_opened",
            "prs_merged",
            percent_text("prs_merged", "prs_opened").alias("merge_rate"),
            "avg_hours_to_merge",
        )
    )


def lapsed_contributors(
    contributors: DataFrame,
    commits: DataFrame,
    as_of: str = "2026-01-01 00:00:00",
    days: int = 180,
) -> DataFrame:
    """Listed human contributors whose latest commit in the repo is ``days`` old.

    Contributors with no dated commit there are left to
    ``contributors_without_commits``.
    """
    ref = F.lit(as_of).cast("timestamp_ntz")
    humans = (
        contributors.filter(
            (F.col("contributor_type") == "User") & F.col("contributor_login").isNotNull()
        )
        .select("repo_id", F.col("contributor_login").alias("author_login"))
        .distinct()
    )
    last = (
        commits.filter(F.col("author_login").isNotNull() & F.col("committed_at").isNotNull())
        .groupBy("repo_id", "author_login")
        .agg(F.max("committed_at").alias("last_commit_at"), F.count("*").alias("commits"))
    )
    return (
        humans.join(last, ["repo_id", "author_login"])
        .filter(F.col("last_commit_at") <= F.timestamp_add("DAY", F.lit(-days), ref))
        .select(
            "repo_id",
            F.col("author_login").alias("contributor_login"),
            "last_commit_at",
            "commits",
            F.datediff(ref.cast("date"), F.col("last_commit_at").cast("date"))
            .cast("long")
            .alias("days_since_last_commit"),
        )
    )


def open_issue_age_buckets(issues: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Open issues per repository by age at ``as_of``: under 7, 30, 90 days, or older.

    Latest issue rows, open meaning no close time; issues created after
    ``as_of`` or without a creation time are left out.
    """
    ref = F.lit(as_of).cast("timestamp_ntz")
    open_ = latest_issues(issues, ["repo_id", "created_at", "closed_at"]).filter(
        F.col("closed_at").isNull() & (F.col("created_at") <= ref)
    )
    age = F.datediff(ref.cast("date"), F.col("created_at").cast("date"))
    bucket = (
        F.when(age < 7, F.lit("<7d"))
        .when(age < 30, F.lit("7-30d"))
        .when(age < 90, F.lit("30-90d"))
        .otherwise(F.lit("90d+"))
    )
    return open_.groupBy("repo_id", bucket.alias("age_bucket")).agg(
        F.count("*").alias("open_issues"), F.min("created_at").alias("oldest_created_at")
    )


def monthly_commit_trend(commits: DataFrame) -> DataFrame:
    """Commits per repository and month against the previous calendar month.

    The previous month is found by date, not by position, so a month
    without commits counts as 0 rather than being skipped.
    """
    monthly = (
        commits.filter(F.col("committed_at").isNotNull())
        .groupBy("repo_id", month_start("committed_at").alias("month"))
        .agg(F.count("*").alias("commits"))
    )
    previous = monthly.select(
        "repo_id",
        F.add_months(F.col("month").cast("date"), 1).cast("timestamp_ntz").alias("month"),
        F.col("commits").alias("previous_commits"),
    )
    return monthly.join(previous, ["repo_id", "month"], "left").select(
        "repo_id",
        "month",
        "commits",
        F.coalesce(F.col("previous_commits"), F.lit(0).cast("long")).alias("previous_commits"),
        (F.col("commits") - F.coalesce(F.col("previous_commits"), F.lit(0))).alias("change"),
    )


# ------------------------------------------------------------------- reviews


def review_load_by_author(pull_requests: DataFrame, review_events: DataFrame) -> DataFrame:
    """Per login and month: pull requests opened and merged, reviews and merges done.

    Reviews of one's own pull requests don't count. Each kind of work is
    counted on its own and the counts are added up per login and month.
    """
    pulls = latest_pull_requests(pull_requests, ["pr_id", "author_login", "created_at", "merged_at"])
    events = review_events.select(
        F.col("actor_login").alias("login"), month_start("acted_at").alias("month"), "pr_id",
        (F.col("action") == "merged").alias("merge"), F.col("action").isin(
            "approved", "changes_requested", "commented").alias("review"))
    reviews = (
        events.filter("review").select("login", "month", "pr_id").distinct()
        .join(pulls.select("pr_id", "author_login"), "pr_id", "left")
        .filter(F.col("author_login").isNull() | (F.col("author_login") != F.col("login")))
    )
    merges = events.filter("merge").select("login", "month", "pr_id").distinct()
    own = lambda time: pulls.select(F.col("author_login").alias("login"), month_start(time).alias("month"))
    work = {"opened": own("created_at"), "merged": own("merged_at"), "reviewed": reviews, "merges_done": merges}
    counts = [
        rows.filter("login is not null and month is not null").groupBy("login", "month").agg(
            *(F.count("*").alias(n) if n == name else F.lit(0).cast("long").alias(n) for n in work))
        for name, rows in work.items()
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("login", "month").agg(*(F.sum(n).alias(n) for n in work))
