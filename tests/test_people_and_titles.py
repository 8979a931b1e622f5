"""Related issues, reviewer influence, erasure, first reviews and the dashboard cube on small tables.

All logins, emails, titles and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import tempfile
from collections import Counter, defaultdict
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest

from devpulse.plans import dashboard, erasure, influence, related
from devpulse.plans.models import Models
from devpulse.sources.tables import RAW_SCHEMAS, REVIEW_EVENTS_SCHEMA, read_table
from devpulse.streaming import file_stream, first_reviews

DAY = dt.datetime(2024, 1, 1)


def _issues(spark, rows):
    return spark.createDataFrame(
        [(i, repo, title, DAY, DAY) for i, repo, title in rows],
        "issue_id long, repo_id long, title string, updated_at timestamp_ntz, ingested_at timestamp_ntz")


def _most_similar(rows):
    """Compares every pair of titles."""
    words = {i: {w for w in re.findall(r"[^\W_]+", (title or "").lower())} for i, _, title in rows}
    repo, found = {i: r for i, r, _ in rows}, []
    often = Counter(w for some in words.values() for w in some)
    weight = lambda some: math.fsum(math.log(len(words) / often[w]) ** 2 for w in some)
    for a in words:
        near = []
        for b in words:
            both = weight(words[a]) * weight(words[b])
            score = round(weight(words[a] & words[b]) / math.sqrt(both), 6) if both and a != b and repo[a] == repo[b] else 0
            if score > 0:
                near.append((-score, b))
        found += [(repo[a], a, rank, b, -score) for rank, (score, b) in enumerate(sorted(near)[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [2000, 3])
def test_related_issues_equal_comparing_every_pair(spark, monkeypatch, at_once):
    monkeypatch.setattr(related, "ENTRIES_AT_ONCE", at_once)
    draw = random.Random(at_once)
    vocabulary = [f"w{n}" for n in range(25)]
    titles = [" ".join(draw.choices(vocabulary, weights=[1 / (n + 1) for n in range(25)], k=draw.randint(1, 6))) for _ in range(110)]
    titles += ["Crash, on START!", "start: crash on", "Überlauf 日本 42", "überlauf", "", None, "!!!", "only_here"] + ["w0 w1"] * 12
    rows = [(n, n % 3 // 2, title) for n, title in enumerate(titles)]
    issues = _issues(spark, rows)
    found = related.related_issues(issues.union(issues)).collect()
    assert sorted(map(tuple, found)) == _most_similar(rows)


def test_no_issues_have_no_related_ones(spark):
    assert related.related_issues(_issues(spark, [])).collect() == []
    assert related.related_issues(_issues(spark, [(1, 1, "alone"), (2, 2, "alone")])).collect() == []


def _influence(links):
    """Solves the ranking's equations directly."""
    people = sorted({p for pair in links for p in pair})
    n, place = len(people), {p: i for i, p in enumerate(people)}
    passed = np.zeros((n, n))
    for (author, reviewer), prs in links.items():
        passed[place[reviewer], place[author]] = prs
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def _reviews(spark, pulls, reviews):
    pulls = spark.createDataFrame([(pr, author, DAY, DAY) for pr, author in pulls],
                                  "pr_id long, author_login string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    return spark.createDataFrame(reviews, "pr_id long, actor_login string, action string"), pulls


def test_influence_solves_its_equations(spark):
    draw = random.Random(5)
    pulls = [(pr, f"p{draw.randint(0, 8)}") for pr in range(60)] + [(100, None), (101, "loop1"), (102, "loop2")]
    reviews = [(pr, f"p{draw.randint(0, 14)}", draw.choice(["approved", "commented", "merged"])) for pr in range(60) for _ in range(3)]
    reviews += [(100, "p1", "approved"), (999, "p1", "approved"), (1, None, "approved"), (101, "loop2", "approved"), (102, "loop1", "approved")]
    links, author = defaultdict(set), dict(pulls)
    for pr, reviewer, action in reviews:
        if reviewer and action != "merged" and author.get(pr) not in (None, reviewer):
            links[author[pr], reviewer].add(pr)
    found = {row.login: row for row in influence.reviewer_influence(*_reviews(spark, pulls, reviews * 2)).collect()}
    expected = _influence({pair: len(prs) for pair, prs in links.items()})
    assert {login: row.influence for login, row in found.items()} == pytest.approx(expected, abs=1e-9)
    assert sum(row.influence for row in found.values()) == pytest.approx(1)
    assert {login: row.reviewed_prs for login, row in found.items()} == {
        login: sum(len(prs) for (_, reviewer), prs in links.items() if reviewer == login) for login in expected}


def test_nobody_has_influence_without_reviews(spark):
    assert influence.reviewer_influence(*_reviews(spark, [(1, "ann")], [(1, "ann", "approved")])).collect() == []


def _tables(spark, **rows):
    schemas = RAW_SCHEMAS | {"review_events": REVIEW_EVENTS_SCHEMA}
    tables = {}
    for name in {**erasure.PERSONAL, **rows}:
        columns = [part.split()[0] for part in schemas[name].split(", ")]
        tables[name] = spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows.get(name, [])], schemas[name])
    return tables


def test_a_person_is_erased_everywhere(spark):
    tables = _tables(
        spark,
        commits=[
            {"sha": "1", "author_login": "ann-x", "author_name": "Ann", "author_email": " Ann@a.test ", "message": "mine"},
            {"sha": "1", "author_login": "ann-x", "author_name": "Ann", "author_email": " Ann@a.test ", "message": "mine"},
            {"sha": "2", "author_name": "A.", "author_email": "ANN@A.TEST", "message": None},
            {"sha": "3", "author_login": "bob", "author_name": "Bob", "author_email": "bob@a.test", "message": "by ann@A.test, ANN-X; ann-xy _ann-x ann@a.tests"},
            {"sha": "4", "author_login": "Ann-X", "author_email": "", "message": "none"},
            {"sha": "5", "author_login": "ann-x", "author_email": "", "message": ""}],
        pull_requests=[{"pr_id": 1, "title": "ask ann-x", "author_login": None}, {"pr_id": 2, "author_login": "ann-x"}],
        contributors=[{"contributor_login": "ann-x", "contributor_name": "Ann"}, {"contributor_name": "Ann"}],
        review_events=[{"event_id": 1, "actor_login": "bob"}])
    root = tempfile.mkdtemp(prefix="erasure-")
    report = erasure.erase_person(tables, "ann-x", root)
    assert sorted(map(tuple, report.collect())) == [
        ("commits", 6, 5), ("contributors", 2, 1), ("issues", 0, 0), ("pull_requests", 2, 2), ("review_events", 1, 0)]
    erased = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in tables}
    assert all(erased[name].schema == tables[name].schema for name in tables)
    commits = erased["commits"].select("sha", "author_login", "author_name", "author_email", "message").collect()
    assert sorted(map(tuple, commits), key=str) == sorted([
        ("1", None, None, None, "mine"), ("1", None, None, None, "mine"), ("2", None, None, None, None),
        ("3", "bob", "Bob", "bob@a.test", "by erased, erased; ann-xy _ann-x ann@a.tests"),
        ("4", "Ann-X", None, "", "none"), ("5", None, None, None, "")], key=str)
    again = erasure.erase_person(erased, "ann-x", tempfile.mkdtemp(prefix="erasure-"))
    assert {row.erased_rows for row in again.collect()} == {0}


def test_first_reviews_do_not_depend_on_arrival(spark, sf0001):
    """Reviews come before, with and after their pull requests, in several runs from one checkpoint."""
    work = tempfile.mkdtemp(prefix="first-reviews-")
    pulls, reviews = read_table(spark, sf0001, "pull_requests"), read_table(spark, sf0001, "review_events")
    table = first_reviews.snapshots(spark, f"{work}/seen")
    for wave in range(3):
        reviews.filter(f"event_id % 3 = {wave}").write.mode("append").parquet(f"{work}/in/review_events.parquet")
        pulls.filter(f"pr_id % 3 = {2 - wave}").write.mode("append").parquet(f"{work}/in/pull_requests.parquet")
        first_reviews.start(
            file_stream(spark, f"{work}/in", "pull_requests", 1), file_stream(spark, f"{work}/in", "review_events", 1), table,
            f"{work}/checkpoint").awaitTermination()
    found = sorted(map(tuple, first_reviews.waits(table.read()).collect()))

    authors, created, first = defaultdict(set), {}, {}
    for row in pulls.collect():
        authors[row.pr_id].add(row.author_login)
        created[row.pr_id] = min(filter(None, (created.get(row.pr_id), row.created_at)), default=None)
    for row in reviews.collect():
        if row.action != "merged" and row.actor_login and row.pr_id in authors and row.actor_login not in authors[row.pr_id]:
            first[row.pr_id] = min(first.get(row.pr_id, row.acted_at), row.acted_at)
    assert [row[:3] for row in found] == sorted((pr, created[pr], at) for pr, at in first.items())


def test_dashboard_cube_counts_authors_anew_in_every_subtotal(spark, monkeypatch):
    rng = random.Random(4)
    repos = {1: ("Go", "a"), 2: ("Go", "b"), 3: ("C", "b"), 4: (None, "a")}
    month = lambda n: n and dt.datetime(2024, n, 1)
    commits = [(rng.choice([1, 2, 3, 4, 5]), rng.choice([None, 1, 2, 3]), rng.choice([None, "ann", "bob", "cy", "dee"])) for _ in range(60)]
    tables = _tables(
        spark,
        repos=[{"repo_id": i, "language": language, "owner_login": owner, "ingested_at": DAY} for i, (language, owner) in repos.items()],
        commits=[{"repo_id": i, "committed_at": at and month(at) + dt.timedelta(days=9), "author_login": who} for i, at, who in commits],
        pull_requests=[{"pr_id": 1, "repo_id": 2, "created_at": month(4), "merged_at": month(5), "author_login": "eve"}])
    groups = defaultdict(list)
    for (i, at, who), kept in product(commits, product([True, False], repeat=3)):
        values = (month(at), *repos.get(i, (None, None)))
        groups[tuple(x for keep, value in zip(kept, values) for x in (not keep, value if keep else None))].append(who)
    expected = {group: (len(all_), len({*all_} - {None})) for group, all_ in groups.items()}

    models = Models(SimpleNamespace(**tables))
    monkeypatch.setattr(dashboard, "COMMITS_PER_TASK", 5)
    assert dashboard._partitions(tables["commits"]) >= 60 // 5  # tasks grow in number, not in size
    found = {tuple(row[:6]): (row.commits, row.authors) for row in dashboard.dashboard_cube(models).collect()}
    assert {group: counts for group, counts in found.items() if counts[0]} == expected
    assert {counts for group, counts in found.items() if group not in expected} == {(0, 0)}
