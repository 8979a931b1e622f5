"""Fetching API response pages from the remote activity service.

Targets (repo names) are spread over a bounded number of tasks; each task
walks its repos' entities page by page with ``mapInPandas`` and emits one
row per response received, in the ``api_pages`` layout. Because tasks
share the service's rate limit, the partition count is the concurrency.

The transport and the clock are arguments: ``urllib_transport`` talks to
the public REST API, tests pass a fake. Responses are data, so the pages
should be landed (written) before anything reads them: a re-run task would
fetch again and could see newer data.

Rate limits: on a 403 that says so (a reset time, a time to retry after, no
requests left, or a message about rate limits) the task waits until the reset
time (or ``default_wait`` seconds) plus ``reset_margin`` and asks again until
the limit clears. On 202 (statistics not ready, for contributors) it waits
``accepted_wait`` seconds and asks again, at most ``max_accepted`` times.
Every response, retries included, becomes a row.

Any other failure ends the fetch of that repository and entity.
``failed_fetches`` lists those whose last page never came, and
``complete_fetches`` leaves their pages out, so that no repository is
ingested in part.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.sources.pages import PAGE_CAPS, PAGE_SIZE
from devpulse.sources.tables import API_PAGES_SCHEMA

# Response of a transport: HTTP status, headers, body text.
Response = tuple[int, dict, str]
Transport = Callable[[str, dict], Response]

#: Status of a request that no answer came to.
NO_ANSWER = 0

# Path of each entity below the repository, and its fixed query parameters.
ENTITY_PATHS: dict[str, tuple[str, dict]] = {
    "repos": ("", {}),
    "commits": ("/commits", {"since": "2024-01-01T00:00:00Z"}),
    "pulls": ("/pulls", {"state": "all", "sort": "updated", "direction": "desc"}),
    "issues": ("/issues", {"state": "all", "sort": "updated", "direction": "desc"}),
    "contributors": ("/contributors", {"anon": "true"}),
}


def urllib_transport(
    token: str | None = None, timeout: float = 30.0, headers: dict | None = None
) -> Transport:
    """A transport over HTTPS with an optional bearer token and extra headers.

    Where no answer comes, the status is ``NO_ANSWER``: that list fails, and the
    others of the task go on.
    """

    def get(url: str, params: dict) -> Response:
        query = f"?{urllib.parse.urlencode(params)}" if params else ""
        request = urllib.request.Request(url + query)
        for name, value in (headers or {}).items():
            request.add_header(name, value)
        if token:
            request.add_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")
        except OSError as err:
            return NO_ANSWER, {}, str(err)

    return get


@dataclass
class FetchPolicy:
    """Paging, cap and retry settings of a fetch."""

    page_size: int = PAGE_SIZE
    caps: dict = field(default_factory=lambda: dict(PAGE_CAPS))
    max_accepted: int = 20
    default_wait: float = 60.0
    reset_margin: float = 5.0
    accepted_wait: float = 3.0
    page_pause: float = 0.5


def _wait_for_reset(headers: dict, now: float, policy: FetchPolicy) -> float:
    reset = headers.get("X-RateLimit-Reset") or headers.get("x-ratelimit-reset")
    try:
        until = float(reset) - now
    except (TypeError, ValueError):
        until = policy.default_wait
    return max(until, 0.0) + policy.reset_margin


def _rate_limited(status: int, headers: dict, body: str) -> bool:
    names = {name.lower(): value for name, value in headers.items()}
    return status in (403, 429) and (
        "x-ratelimit-reset" in names and names.get("x-ratelimit-remaining", "0") == "0"
        or "retry-after" in names or "rate limit" in body.lower())


def fetch_repo_entity(
    repo_full_name: str,
    entity: str,
    transport: Transport,
    policy: FetchPolicy,
    sleep: Callable[[float], None] = time.sleep,
    now: Callable[[], float] = time.time,
    api_root: str = "",
) -> Iterator[tuple[str, int, int, dt.datetime, str]]:
    """Responses for one repo and entity: (entity, page, status, fetched_at, body)."""
    path, fixed = ENTITY_PATHS[entity]
    url = f"{api_root}/repos/{repo_full_name}{path}"
    last_page = 1 if entity == "repos" else policy.caps.get(entity, 1)
    page = 1
    while page <= last_page:
        params = dict(fixed)
        if entity != "repos":
            params.update({"per_page": policy.page_size, "page": page})
        accepted = 0
        while True:
            status, headers, body = transport(url, params)
            fetched = dt.datetime.fromtimestamp(now(), dt.timezone.utc).replace(tzinfo=None)
            yield entity, page, status, fetched, body
            if _rate_limited(status, headers, body):
                sleep(_wait_for_reset(headers, now(), policy))
            elif status == 202 and entity == "contributors" and accepted < policy.max_accepted:
                accepted += 1
                sleep(policy.accepted_wait)
            else:
                break
        if status != 200 or entity == "repos":
            return
        try:
            records = json.loads(body)
        except ValueError:
            return
        if not isinstance(records, list) or len(records) < policy.page_size:
            return
        sleep(policy.page_pause)
        page += 1


def fetch_pages(
    targets: DataFrame,
    transport_factory: Callable[[], Transport],
    api_root: str,
    fetch_id: int,
    entities: Sequence[str] = ("repos", "commits", "pulls", "issues", "contributors"),
    policy: FetchPolicy | None = None,
    concurrency: int = 4,
    sleep: Callable[[float], None] = time.sleep,
    now: Callable[[], float] = time.time,
) -> DataFrame:
    """Fetch every entity of every target repo; one row per response.

    ``targets`` needs a ``repo_full_name`` column; ``api_root`` is the
    service's base URL (repos live at ``{api_root}/repos/{owner}/{name}``).
    ``transport_factory`` is
    called once per task, on the executor, so connections and tokens are
    made where they are used.
    """
    policy = policy or FetchPolicy()
    requests = targets.select(
        "repo_full_name", F.explode(F.array(*[F.lit(e) for e in entities])).alias("entity")
    ).repartition(concurrency)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            rows = []
            for repo, entity in zip(batch["repo_full_name"], batch["entity"]):
                for ent, page, status, fetched, body in fetch_repo_entity(
                    repo, entity, transport, policy, sleep, now, api_root
                ):
                    rows.append((fetch_id, ent, repo, page, status, fetched, body))
            yield pd.DataFrame(
                rows,
                columns=["fetch_id", "entity", "repo_full_name", "page", "status", "fetched_at", "body"],
            ).astype({"fetch_id": "int64", "page": "int32", "status": "int32"})

    return requests.mapInPandas(run, API_PAGES_SCHEMA)


def _whole(body: str = "body") -> Column:
    """Whether a body is whole JSON of the kind asked for: a repository, or a list of records."""
    return F.when(F.col("entity") == "repos", F.json_object_keys(body).isNotNull()).otherwise(
        F.json_array_length(body).isNotNull())


def _seconds(time: str) -> Column:
    """Seconds since 1970 of a zone-less UTC time, whatever the session's time zone."""
    days = F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date"))
    return days * 86400.0 + F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time)).cast("double")


def replay_pages(request_log: DataFrame, policy: FetchPolicy | None = None) -> DataFrame:
    """The recorded responses that a fetch takes, as ``fetch_pages`` gives them.

    A page's answers come in the order of ``responded_at``, then ``request_id``. Each
    403, and each 202 for contributors, is waited out; the answer after them
    settles the page. The next page is asked for while pages come whole and full, up
    to the cap. ``wait_seconds`` is the wait after an answer, and ``complete`` tells
    whether the whole list of that repository and entity came.

    All this is decided without the bodies, which join the chosen answers in the end.
    A window holds one list: a few pages with their retries.
    """
    policy = policy or FetchPolicy()
    target = ["fetch_id", "entity", "repo_full_name"]
    cap = F.lit(1)
    for entity, pages in policy.caps.items():
        cap = F.when(F.col("entity") == entity, pages).otherwise(cap)
    limited, accepted = F.col("status") == 403, (F.col("status") == 202) & (F.col("entity") == "contributors")
    until_reset = F.when(F.col("ratelimit_reset").isNotNull(), F.greatest(F.col("ratelimit_reset") - _seconds("responded_at"), F.lit(0.0)))
    received = (F.col("status") == 200) & F.coalesce(_whole(), F.lit(False))
    answers = request_log.select(
        *target, "page", "responded_at", "request_id", cap.alias("cap"), (~(limited | accepted)).alias("settles"), received.alias("received"),
        (received & (F.coalesce(F.json_array_length("body"), F.lit(0)) >= policy.page_size)).alias("full"),
        F.when(accepted, policy.accepted_wait).when(
            limited, F.coalesce(until_reset, F.lit(policy.default_wait)) + policy.reset_margin).otherwise(0.0).alias("wait_seconds"),
    ).filter(F.col("page").between(1, F.col("cap")))

    order = ["responded_at", "request_id"]
    of_page, of_target = Window.partitionBy(*target, "page"), Window.partitionBy(*target)
    settled = F.max("settles").over(of_page.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    taken = answers.withColumn("settled", settled).filter(~F.coalesce("settled", F.lit(False))).withColumn("more", F.max("full").over(of_page))
    by_page = of_target.orderBy("page")
    reached = (F.dense_rank().over(by_page) == F.col("page")) & F.coalesce(
        F.min("more").over(by_page.rangeBetween(Window.unboundedPreceding, -1)), F.lit(True))
    whole_list = F.col("received") & (~F.col("full") | (F.col("page") == F.col("cap")))
    asked = taken.withColumn("reached", reached).filter("reached").withColumn("complete", F.last(whole_list).over(
        of_target.orderBy("page", *order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return request_log.join(asked.select("request_id", "wait_seconds", "complete"), "request_id").select(
        *target, "page", "status", F.col("responded_at").alias("fetched_at"), "body", "wait_seconds", "complete")


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Fetches of a repository's entity that ended without their last page.

    One row per ``fetch_id``, ``entity`` and ``repo_full_name``, with the page
    and the statuses received for it. A page counts as received when a
    response with status 200 held whole JSON.
    """
    whole = (F.col("status") == 200) & _whole()
    by_page = pages.groupBy("fetch_id", "entity", "repo_full_name", "page").agg(
        F.max(F.coalesce(whole, F.lit(False))).alias("received"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )
    last = F.max(F.struct("page", "received", "statuses")).alias("last")
    return by_page.groupBy("fetch_id", "entity", "repo_full_name").agg(last).filter(~F.col("last.received")).select(
        "fetch_id", "entity", "repo_full_name", "last.page", "last.statuses")


def complete_fetches(pages: DataFrame) -> DataFrame:
    """``pages`` without those of failed fetches."""
    return pages.join(failed_fetches(pages), ["fetch_id", "entity", "repo_full_name"], "left_anti").select(pages.columns)
