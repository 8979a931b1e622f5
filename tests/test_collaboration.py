"""Collaboration analyses on rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from devpulse.plans import collaboration


def at(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def test_mentions_link_to_numbers_of_the_same_repository(spark):
    messages = {
        "a": "Fix #12, see (#0012) and #7.", "b": "owner/name#12 x_#12 v1.#12 pre-#12 9#12", "c": "##12\n#7th",
        "d": "#99999999999999999999 #", "e": None, "f": "#1#12"}
    commits = spark.createDataFrame([(sha, repo, text) for sha, text in messages.items() for repo in (1, 1, 2)], "sha string, repo_id long, message string")
    pulls = spark.createDataFrame([(1, 500, 12), (1, 500, 12), (2, 501, 1)], "repo_id long, pr_id long, pr_number long")
    issues = spark.createDataFrame([(1, 900, 7), (3, 901, 12)], "repo_id long, issue_id long, issue_number long")
    found = collaboration.commit_references(commits, pulls, issues).collect()
    assert sorted(map(tuple, found)) == [
        ("a", 1, "issue", 900, 7), ("a", 1, "pull_request", 500, 12), ("c", 1, "issue", 900, 7), ("c", 1, "pull_request", 500, 12),
        ("f", 2, "pull_request", 501, 1)]


def test_a_review_takes_the_newest_earlier_snapshot(spark):
    pulls = spark.createDataFrame([
        (1, "open", at("01-01"), None, None, at("02-01")), (1, "closed", at("01-05"), at("01-05"), None, at("02-01")),
        (1, "closed", at("01-05"), at("01-05"), at("01-05"), at("02-02")), (1, "open", None, None, None, at("02-03"))],
        "pr_id long, state string, updated_at timestamp_ntz, closed_at timestamp_ntz, merged_at timestamp_ntz, ingested_at timestamp_ntz")
    reviews = spark.createDataFrame([
        (1, 1, "ann", "approved", at("01-04")), (1, 1, "ann", "approved", at("01-04")), (2, 1, None, "commented", at("01-05")),
        (3, 1, "bob", "commented", at("01-05")), (4, 1, "bob", "merged", at("01-06")), (5, 1, "bob", "approved", dt.datetime(2023, 1, 1)),
        (6, 9, "bob", "approved", at("01-06"))], "event_id long, pr_id long, actor_login string, action string, acted_at timestamp_ntz")
    found = {row.event_id: tuple(row[5:]) for row in collaboration.pr_state_at_review(reviews, pulls).collect()}
    merged = (at("01-05"), "closed", True)
    assert found == {1: (at("01-01"), "open", False), 2: merged, 3: merged, 5: (None,) * 3, 6: (None,) * 3}


def test_the_merge_curve_counts_those_still_open(spark):
    start = at("01-01 10:59")
    hours = lambda n: start.replace(minute=0) + dt.timedelta(hours=n)
    rows = [(1, hours(1), None), (2, hours(2), None), (3, hours(2), None), (4, None, hours(2)), (5, None, None), (6, hours(4), None)]
    pulls = spark.createDataFrame(
        [(pr, 1, start, merged, closed, None, hours(3)) for pr, merged, closed in rows] + [(7, 2, None, hours(1), None, None, hours(3))],
        "pr_id long, repo_id long, created_at timestamp_ntz, merged_at timestamp_ntz, closed_at timestamp_ntz, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    found = [tuple(row) for row in collaboration.merge_time_curve(pulls).orderBy("hours").collect()]
    # Of six one merges after an hour, of the other five two after two, and the last of those watched for four.
    assert [row[:4] for row in found] == [(1, 1, 6, 1), (1, 2, 5, 2), (1, 4, 1, 1)]
    assert [row[4] for row in found] == pytest.approx([5 / 6, 1 / 2, 0])


def test_exactly_two_hours_continue_a_session(spark):
    start = at("01-01 23:30")
    times = [start, start + dt.timedelta(hours=2), start + dt.timedelta(hours=4, microseconds=1)]
    rows = [("ann", times[0], "x", 1), ("ann", times[0], "x", 2), ("ann", times[1], "y", 1), ("ann", times[2], "z", 1), ("bob", times[0], "q", 1),
            (None, times[0], "q", 1), ("ann", None, "w", 1)]
    commits = spark.createDataFrame(rows, "author_login string, committed_at timestamp_ntz, sha string, repo_id long")
    found = collaboration.author_work_sessions(commits).collect()
    assert sorted(map(tuple, found)) == [
        ("ann", times[0], times[1], 2, 2), ("ann", times[2], times[2], 1, 1), ("bob", times[0], times[0], 1, 1)]


def test_shared_authors_are_within_the_error_of_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(collaboration, "SKETCH_SIZE", 12)
    active = {1: range(20_000), 2: range(15_000, 30_000), 4: range(40_000, 40_010)}
    rows = [(f"a{n}", at(f"{month:02}-03")) for month, authors in active.items() for n in authors] + [(None, at("07-01")), ("a1", None)]
    found = collaboration.authors_shared_between_months(spark.createDataFrame(rows, "author_login string, committed_at timestamp_ntz")).collect()
    assert [(row.month_a.month, row.month_b.month) for row in sorted(found)] == [(1, 2), (1, 4), (2, 4)]
    for row in found:
        a, b = set(active[row.month_a.month]), set(active[row.month_b.month])
        assert row.est_a == pytest.approx(len(a), rel=0.05) and row.est_b == pytest.approx(len(b), rel=0.05)
        assert abs(row.est_shared - len(a & b)) <= 0.05 * len(a | b)


def test_splits_are_the_best_of_all(spark):
    draw = np.random.default_rng(1)
    cost = lambda y, edges, penalty: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * (len(edges) - 2)
    for _ in range(30):
        counts = draw.poisson(np.repeat(draw.integers(0, 40, 3), 3)).astype(float)
        y, penalty = 2 * np.sqrt(counts), 3 * np.log(9)
        every = [[0, *some, 9] for n in range(9) for some in itertools.combinations(range(1, 9), n)]
        found = [0, *collaboration.best_splits(counts, penalty), 9]
        assert cost(y, found, penalty) == pytest.approx(min(cost(y, edges, penalty) for edges in every))
    assert collaboration.best_splits(np.full(300, 7.0), 3 * np.log(300)) == []


def test_a_jump_in_weekly_commits_is_found(spark):
    monday = at("01-01")
    weekly = [2] * 10 + [20] * 10 + [0] * 10
    rows = [(f"{week}-{n}", 1, monday + dt.timedelta(weeks=week), at("12-01")) for week, n_commits in enumerate(weekly) for n in range(n_commits)]
    rows += [(f"flat{week}", 2, monday + dt.timedelta(weeks=week), at("12-01")) for week in range(31)]
    rows += [("late", 1, at("12-02"), at("12-01")), ("undated", 1, None, at("12-01")), rows[0]]
    commits = spark.createDataFrame(rows, "sha string, repo_id long, committed_at timestamp_ntz, ingested_at timestamp_ntz")
    assert sorted(map(tuple, collaboration.commit_activity_shifts(commits).collect())) == [
        (1, monday + dt.timedelta(weeks=10), 2.0, 20.0), (1, monday + dt.timedelta(weeks=20), 20.0, 0.0)]
