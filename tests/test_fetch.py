"""Fetching pages against a fake activity service and a fake clock."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from devpulse import jobs
from devpulse.plans import refetch
from devpulse.sources.fetch import (
    NO_ANSWER,
    FetchPolicy,
    complete_fetches,
    failed_fetches,
    fetch_pages,
    fetch_repo_entity,
    replay_pages,
)


class FakeService:
    """Made-up responses: pages of commits and a rate limit that resets."""

    def __init__(self, sizes, throttle_first=False, accepted_first=False):
        self.sizes = sizes
        self.throttle_first = throttle_first
        self.accepted_first = accepted_first
        self.calls = []

    def __call__(self, url, params):
        self.calls.append((url, dict(params)))
        if self.throttle_first and len(self.calls) == 1:
            return 403, {"X-RateLimit-Reset": "1000"}, '{"message": "rate limited"}'
        if self.accepted_first and len(self.calls) == 1:
            return 202, {}, ""
        page = params.get("page", 1)
        n = self.sizes[page - 1] if page <= len(self.sizes) else 0
        return 200, {}, json.dumps([{"sha": f"{page}-{i}"} for i in range(n)])


class FakeClock:
    def __init__(self):
        self.t = 900.0
        self.slept = []

    def now(self):
        return self.t

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.t += seconds


def test_stops_after_first_short_page():
    service, clock = FakeService([100, 40, 100]), FakeClock()
    out = list(fetch_repo_entity("o/r", "commits", service, FetchPolicy(), clock.sleep, clock.now))
    assert [(e, p, s) for e, p, s, _, _ in out] == [("commits", 1, 200), ("commits", 2, 200)]
    assert service.calls[0][1]["since"] == "2024-01-01T00:00:00Z"


def test_cap_limits_pages_per_entity():
    clock = FakeClock()
    commits = list(fetch_repo_entity("o/r", "commits", FakeService([100] * 6), FetchPolicy(),
                                     clock.sleep, clock.now))
    contributors = list(fetch_repo_entity("o/r", "contributors", FakeService([100] * 3),
                                          FetchPolicy(), clock.sleep, clock.now))
    assert [p for _, p, _, _, _ in commits] == [1, 2, 3, 4, 5]
    assert [p for _, p, _, _, _ in contributors] == [1, 2]


def test_rate_limit_waits_for_reset_then_retries():
    service, clock = FakeService([10], throttle_first=True), FakeClock()
    out = list(fetch_repo_entity("o/r", "commits", service, FetchPolicy(), clock.sleep, clock.now))
    assert [s for _, _, s, _, _ in out] == [403, 200]
    assert clock.slept[0] == 1000 - 900 + 5


def test_accepted_contributors_wait_and_retry():
    service, clock = FakeService([3], accepted_first=True), FakeClock()
    out = list(fetch_repo_entity("o/r", "contributors", service, FetchPolicy(), clock.sleep, clock.now))
    assert [s for _, _, s, _, _ in out] == [202, 200]
    assert clock.slept[0] == 3.0


def test_rate_limits_are_waited_out_and_other_refusals_end_the_fetch():
    answers = [(403, {"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": "950"}, "{}")] * 9 + [(200, {}, "[]")]
    clock = FakeClock()
    out = list(fetch_repo_entity("o/r", "pulls", lambda *_: answers.pop(0), FetchPolicy(), clock.sleep, clock.now))
    assert [s for _, _, s, _, _ in out] == [403] * 9 + [200]
    out = list(fetch_repo_entity("o/r", "pulls", lambda *_: (403, {}, "{}"), FetchPolicy(), clock.sleep, clock.now))
    assert [s for _, _, s, _, _ in out] == [403]


def test_a_repository_that_fails_midway_is_reported_and_left_out(spark):
    class Breaks(FakeService):
        """Made-up service that loses the second page of one repository."""

        def __call__(self, url, params):
            if "o/bad" in url and params["page"] == 2:
                return 502, {}, "bad gateway"
            return super().__call__(url, params)

    targets = spark.createDataFrame([("o/bad",), ("o/good",)], "repo_full_name string")
    pages = fetch_pages(targets, lambda: Breaks([100, 100, 7]), "https://service.example", fetch_id=1,
                        entities=("commits",), policy=FetchPolicy(page_pause=0.0), sleep=lambda s: None)
    assert [tuple(r) for r in failed_fetches(pages).collect()] == [(1, "commits", "o/bad", 2, [502])]
    assert {r.repo_full_name for r in complete_fetches(pages).collect()} == {"o/good"}


def _recorded(spark, answers):
    """A made-up request log of one commit list: (page, status, reset after seconds or None, body)."""
    rows = [(n, 1, "commits", "a/b", page, status, None if reset is None else 0, None if reset is None else 1_700_000_000 + n + reset,
             dt.datetime(2023, 11, 14, 22, 13, 20) + dt.timedelta(seconds=n), body)
            for n, (page, status, reset, body) in enumerate(answers)]
    return spark.createDataFrame(rows, "request_id long, fetch_id long, entity string, repo_full_name string, page int, "
                                 "status int, ratelimit_remaining long, ratelimit_reset long, responded_at timestamp_ntz, body string")


FULL = json.dumps([{"sha": str(n)} for n in range(100)])
LIMITED = '{"message":"API rate limit exceeded"}'


@pytest.mark.parametrize("answers, waits, complete", [
    ([(1, 200, 9, FULL), (2, 200, 9, "[]")], [0, 0], True),
    ([(1, 403, 30, LIMITED), (1, 403, None, LIMITED), (1, 200, 9, "[]")], [35, 65, 0], True),
    ([(1, 403, -30, LIMITED)], [5], False),
    ([(1, 403, None, '{"message":"Resource not accessible"}'), (1, 200, 9, "[]")], [65, 0], True),
    ([(1, 200, 9, FULL), (3, 200, 9, "[]")], [0], False),
    ([(2, 200, 9, "[]"), (1, 502, 9, "")], [0], False),
    ([(page, 200, 9, FULL) for page in range(1, 8)], [0] * 5, True),
    ([(1, 200, 9, FULL), (2, 502, 9, ""), (2, 200, 9, "[]")], [0, 0], False),
    ([(1, 200, 9, FULL)], [0], False),
    ([(1, 200, 9, '[{"sha": ')], [0], False),
    ([(1, 200, 9, "[]"), (1, 200, 9, FULL), (2, 200, 9, "[]")], [0], True),
])
def test_replay_takes_the_answers_a_fetch_would_get(spark, answers, waits, complete):
    rows = sorted(replay_pages(_recorded(spark, answers)).collect(), key=lambda r: r.fetched_at)
    assert [r.wait_seconds for r in rows] == pytest.approx(waits)
    assert {r.complete for r in rows} == {complete}


def test_only_whole_lists_are_landed(spark, sf001):
    report = jobs.fetch_and_ingest(spark, sf001).collect()
    assert len({(r.fetch_id, r.entity, r.repo_full_name) for r in report}) == len(report)
    assert {r.outcome for r in report} == {"landed", "failed", "skipped"}
    for r in report:
        if r.outcome != "landed":
            assert (r.landed_rows, r.rejected_rows) == (0, 0)
        else:
            assert r.failed_status is None
        if r.outcome == "skipped":
            assert (r.retries, r.wait_seconds) == (0, 0)


def test_live_fetch_lands_whole_lists_only(spark, tmp_path):
    """A made-up service: one repository is whole, one breaks off midway, one is gone and one moved."""

    def transport():
        ids = {"o/whole": 1, "o/broken": 2, "o/moved": 3}

        def get(url, params):
            name, _, entity = url.removeprefix("http://service/repos/").partition("/")[2].partition("/")
            name = f"o/{name}"
            if name not in ids and name != "o/new":
                return 404, {}, "{}"
            if not entity:
                full_name = "o/new" if name == "o/moved" else name
                return 200, {}, json.dumps({"id": ids[name], "full_name": full_name, "name": full_name[2:], "owner": {"login": "o"}})
            if entity != "commits":
                return 200, {}, "[]"
            if name == "o/broken" and params["page"] == 2:
                return NO_ANSWER, {}, "timed out"
            count = 100 if params["page"] == 1 else 3
            return 200, {}, json.dumps([
                {"sha": f"{name}-{params['page']}-{i}", "commit": {"message": "", "author": {"date": "2024-02-01T00:00:00Z"}}} for i in range(count)])

        return get

    tracked = spark.createDataFrame([("o/whole",), ("o/whole ",), ("o/broken",), ("o/gone",), ("o/moved",), (None,)], "full_name string")
    report = refetch.fetch_tracked_repos(tracked, transport, "http://service", str(tmp_path), 7, sleep=lambda seconds: None)
    found = {(row.entity, row.repo_full_name): tuple(row[2:]) for row in report.collect()}
    assert {key: row for key, row in found.items() if key[0] in ("repos", "commits")} == {
        ("repos", "o/whole"): ("landed", None, 1), ("repos", "o/broken"): ("landed", None, 1), ("repos", "o/gone"): ("failed", 404, 0),
        ("repos", "o/moved"): ("landed", None, 1), ("commits", "o/whole"): ("landed", None, 103),
        ("commits", "o/broken"): ("failed", NO_ANSWER, 0), ("commits", "o/new"): ("landed", None, 103)}
    commits = spark.read.parquet(f"{tmp_path}/landed/commits.parquet")
    assert {tuple(row) for row in commits.groupBy("repo_id", "repo_full_name").count().collect()} == {(1, "o/whole", 103), (3, "o/new", 103)}
