"""Ingest: API response pages to typed activity rows.

Each entity's records are parsed with a declared JSON schema where the
pages are read. A record's top-level keys are kept beside the parsed struct
because an absent key and an explicit null mean different things: absent
counters default to 0, absent contributor types to 'User', and an issue
carrying a ``pull_request`` key at all is a pull request.

A record that lacks a required field or holds an unparseable timestamp is
rejected on its own, with a reason, while the rest of its repository's
records go on. Repositories the repos table cannot resolve are skipped and
reported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions import ntz_literal, parse_utc_timestamp, truncate_text
from devpulse.runs import write_dataset
from devpulse.sources.pages import PAGE_CAPS, capped_records
from devpulse.sources.tables import RAW_SCHEMAS

# Longest commit message and pull-request or issue title an ingest keeps.
MAX_MESSAGE_CHARS = 500
MAX_TITLE_CHARS = 300

MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

_REPO_JSON = (
    "id bigint, full_name string, name string, owner struct<login: string>, "
    "description string, language string, stargazers_count bigint, forks_count bigint, "
    "watchers_count bigint, open_issues_count bigint, created_at string, "
    "updated_at string, topics array<string>"
)
_COMMIT_JSON = "sha string, author struct<login: string>, commit string"
_COMMIT_META_JSON = "author struct<name: string, email: string, date: string>, message string"
_PULL_JSON = (
    "id bigint, number bigint, title string, state string, user struct<login: string>, "
    "created_at string, updated_at string, closed_at string, merged_at string, "
    "comments int, review_comments int, commits int, additions int, deletions int, "
    "changed_files int"
)
_ISSUE_JSON = (
    "id bigint, number bigint, title string, state string, user struct<login: string>, "
    "labels array<struct<name: string>>, comments int, created_at string, "
    "updated_at string, closed_at string"
)
_CONTRIBUTOR_JSON = "login string, name string, type string, contributions int"

QUARANTINE_COLUMNS = ["fetch_id", "entity", "repo_full_name", "page", "position", "reason"]


class IngestResult(NamedTuple):
    """Accepted rows, rejected records with reasons, and skipped targets.

    ``split`` takes ``rows`` and ``rejected`` from ``parsed``; a caller that
    writes both lands the parsed records first, so pages are parsed once.
    """

    rows: DataFrame
    rejected: DataFrame
    skipped: DataFrame
    parsed: DataFrame
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]

    def landed(self, path: str) -> IngestResult:
        """The same result, read from its parsed records written to ``path``."""
        write_dataset(self.parsed, path)
        parsed = self.parsed.sparkSession.read.schema(self.parsed.schema).parquet(path)
        rows, rejected = self.split(parsed)
        return self._replace(rows=rows, rejected=rejected, parsed=parsed)


def _has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def _present_or(keys: Column, key: str, value: Column, default) -> Column:
    """``value`` when the record has ``key`` (even as null), else ``default``."""
    return F.when(_has_key(keys, key), value).otherwise(F.lit(default))


def _timestamps(texts: dict[str, Column]) -> tuple[dict[str, Column], Column]:
    """Parsed timestamps and a flag for present text that does not parse."""
    parsed = {name: parse_utc_timestamp(t) for name, t in texts.items()}
    bad = F.lit(False)
    for name, t in texts.items():
        bad = bad | (t.isNotNull() & parsed[name].isNull())
    return parsed, bad


def _reason(missing: Column, bad_ts: Column) -> Column:
    return F.when(missing, F.lit(MISSING_FIELD)).when(bad_ts, F.lit(BAD_TIMESTAMP))


def _ingested_at(batch_ts: dt.datetime | None) -> Column:
    """Batch time plus the record's place in its fetch, in microseconds.

    Without a batch time the page's own fetch time is used, so reruns and
    recomputed tasks give the same values.
    """
    offset = (F.col("page").cast("long") - 1) * 1000 + F.col("position")
    base = ntz_literal(batch_ts) if batch_ts else F.col("fetched_at")
    return F.timestamp_add("MICROSECOND", offset, base)


# ------------------------------------------------------------------ parsers


def parse_commits(records: DataFrame) -> DataFrame:
    """Commit records to the landed commit columns plus ``reason``."""
    r = F.from_json("record", _COMMIT_JSON)
    meta_text = r["commit"]
    meta = F.from_json(meta_text, _COMMIT_META_JSON)
    meta_keys = F.json_object_keys(meta_text)
    ts, bad = _timestamps({"committed_at": meta["author"]["date"]})
    message = _present_or(meta_keys, "message", truncate_text(meta["message"], MAX_MESSAGE_CHARS), "")
    return records.select(
        "*",
        r["sha"].alias("sha"),
        r["author"]["login"].alias("author_login"),
        meta["author"]["name"].alias("author_name"),
        meta["author"]["email"].alias("author_email"),
        message.alias("message"),
        ts["committed_at"].alias("committed_at"),
        _reason(r["sha"].isNull(), bad).alias("reason"),
    )


def parse_pull_requests(records: DataFrame) -> DataFrame:
    """Pull-request records to the landed columns plus ``reason``."""
    r = F.from_json("record", _PULL_JSON)
    keys = F.json_object_keys("record")
    ts, bad = _timestamps({c: r[c] for c in ("created_at", "updated_at", "closed_at", "merged_at")})
    counters = ["comments", "review_comments", "commits", "additions", "deletions", "changed_files"]
    missing = r["id"].isNull() | r["number"].isNull() | r["title"].isNull()
    return records.select(
        "*",
        r["id"].alias("pr_id"),
        r["number"].alias("pr_number"),
        truncate_text(r["title"], MAX_TITLE_CHARS).alias("title"),
        r["state"].alias("state"),
        r["user"]["login"].alias("author_login"),
        *[ts[c].alias(c) for c in ("created_at", "updated_at", "closed_at", "merged_at")],
        *[_present_or(keys, c, r[c], 0).cast("int").alias(c) for c in counters],
        _reason(missing, bad).alias("reason"),
    )


def parse_issues(records: DataFrame) -> DataFrame:
    """Issue records, pull requests left out, to the landed columns plus ``reason``."""
    r = F.from_json("record", _ISSUE_JSON)
    keys = F.json_object_keys("record")
    ts, bad = _timestamps({c: r[c] for c in ("created_at", "updated_at", "closed_at")})
    names = F.array_join(F.transform(r["labels"], lambda label: label["name"]), ",")
    missing = r["id"].isNull() | r["number"].isNull() | r["title"].isNull()
    return records.filter(~_has_key(keys, "pull_request")).select(
        "*",
        r["id"].alias("issue_id"),
        r["number"].alias("issue_number"),
        truncate_text(r["title"], MAX_TITLE_CHARS).alias("title"),
        r["state"].alias("state"),
        r["user"]["login"].alias("author_login"),
        *[ts[c].alias(c) for c in ("created_at", "updated_at", "closed_at")],
        _present_or(keys, "comments", r["comments"], 0).cast("int").alias("comments"),
        F.coalesce(names, F.lit("")).alias("labels"),
        _reason(missing, bad).alias("reason"),
    )


def parse_contributors(records: DataFrame) -> DataFrame:
    """Contributor records, anonymous ones included, to the landed columns.

    An 'Anonymous' contributor keeps its name and loses any login; every
    other type keeps its login and no name.
    """
    r = F.from_json("record", _CONTRIBUTOR_JSON)
    keys = F.json_object_keys("record")
    ctype = _present_or(keys, "type", r["type"], "User")
    anonymous = ctype.eqNullSafe("Anonymous")
    return records.select(
        "*",
        F.when(~anonymous, r["login"]).alias("contributor_login"),
        F.when(anonymous, r["name"]).alias("contributor_name"),
        _present_or(keys, "contributions", r["contributions"], 0).cast("int").alias("contributions"),
        ctype.alias("contributor_type"),
        F.lit(None).cast("string").alias("reason"),
    )


def parse_repos(pages: DataFrame) -> DataFrame:
    """Repository objects (one per page) to the landed repos columns plus ``reason``."""
    r = F.from_json("body", _REPO_JSON)
    ts, bad = _timestamps({c: r[c] for c in ("created_at", "updated_at")})
    return pages.select(
        "fetch_id",
        "entity",
        "repo_full_name",
        "page",
        F.lit(0).alias("position"),
        "fetched_at",
        r["id"].alias("repo_id"),
        r["full_name"].alias("full_name"),
        r["owner"]["login"].alias("owner_login"),
        r["name"].alias("name"),
        r["description"].alias("description"),
        r["language"].alias("language"),
        r["stargazers_count"].alias("stargazers_count"),
        r["forks_count"].alias("forks_count"),
        r["watchers_count"].alias("watchers_count"),
        r["open_issues_count"].alias("open_issues_count"),
        ts["created_at"].alias("created_at"),
        ts["updated_at"].alias("updated_at"),
        F.coalesce(F.array_join(r["topics"], ","), F.lit("")).alias("topics"),
        _reason(r["id"].isNull() | r["full_name"].isNull(), bad).alias("reason"),
    )


# ------------------------------------------------------------ repo lookups


def repo_id_lookup(repos: DataFrame) -> DataFrame:
    """full_name -> repo_id, exact text; id 0 never resolves, the smallest id wins."""
    return (
        repos.filter(F.col("full_name").isNotNull() & (F.col("repo_id") != 0))
        .groupBy(F.col("full_name").alias("repo_full_name"))
        .agg(F.min("repo_id").alias("repo_id"))
    )


def resolve_repo_ids(tracked_repos: DataFrame, repos: DataFrame) -> DataFrame:
    """Each distinct tracked name with its repo_id, 'resolved' or 'skipped'."""
    lookup = repo_id_lookup(repos).withColumnRenamed("repo_full_name", "full_name")
    return (
        tracked_repos.select("full_name")
        .distinct()
        .join(lookup, "full_name", "left")
        .select(
            "full_name",
            "repo_id",
            F.when(F.col("repo_id").isNotNull(), F.lit("resolved"))
            .otherwise(F.lit("skipped"))
            .alias("status"),
        )
    )


def unresolved_tracked_repos(tracked_repos: DataFrame, repos: DataFrame) -> DataFrame:
    """Each tracked name that no repository has, with the repository it probably means.

    The suggestion equals the name but for letter case and outer spaces.
    """
    plain = F.lower(F.trim("full_name"))
    known = repos.filter((F.col("repo_id") != 0) & F.col("full_name").isNotNull())
    suggested = known.groupBy(plain.alias("_plain")).agg(
        F.min(F.struct("repo_id", "full_name")).alias("_suggested"))
    one_slash = F.col("full_name").rlike("(?s)^[^/]*/[^/]*$")
    part = lambda n: F.when(one_slash, F.split_part("full_name", F.lit("/"), F.lit(n)))
    return (
        tracked_repos.select("full_name").distinct().join(known, "full_name", "left_anti")
        .withColumn("_plain", plain).join(suggested, "_plain", "left")
        .select("full_name", part(1).alias("owner"), part(2).alias("name"),
                F.col("_suggested.repo_id").alias("suggested_repo_id"),
                F.col("_suggested.full_name").alias("suggested_full_name"))
    )


# ------------------------------------------------------------------ ingests

PARSERS = {
    "commits": parse_commits,
    "pulls": parse_pull_requests,
    "issues": parse_issues,
    "contributors": parse_contributors,
}
# Landed dataset of each list entity.
LANDED_TABLE = {
    "repos": "repos",
    "commits": "commits",
    "pulls": "pull_requests",
    "issues": "issues",
    "contributors": "contributors",
}


def _landed_columns(entity: str) -> list[str]:
    ddl = RAW_SCHEMAS[LANDED_TABLE[entity]]
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


def _accepted_and_rejected(
    parsed: DataFrame, entity: str, reject_whole_repo: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Landed rows and quarantined records of parsed records, by their ``reason``."""
    accepted = parsed.filter(F.col("reason").isNull())
    rejected = parsed.filter(F.col("reason").isNotNull())
    if reject_whole_repo:
        bad = rejected.select("fetch_id", "repo_full_name").distinct()
        accepted = accepted.join(bad, ["fetch_id", "repo_full_name"], "left_anti")
    return accepted.select(*_landed_columns(entity)), rejected.select(*QUARANTINE_COLUMNS)


def ingest_list_entity(
    api_pages: DataFrame,
    repos: DataFrame,
    entity: str,
    batch_ts: dt.datetime | None = None,
    caps=PAGE_CAPS,
    reject_whole_repo: bool = False,
) -> IngestResult:
    """Typed rows of one list entity from its capped pages, with reports."""
    parsed = capped_records(api_pages, entity, PARSERS[entity], caps)
    targets = api_pages.filter(F.col("entity") == entity).select("repo_full_name")
    return split_resolved(parsed, targets, repos, entity, batch_ts, reject_whole_repo)


def split_resolved(
    parsed: DataFrame,
    targets: DataFrame,
    repos: DataFrame,
    entity: str,
    batch_ts: dt.datetime | None = None,
    reject_whole_repo: bool = False,
) -> IngestResult:
    """Attach repo ids to parsed, capped records and split accepted from rejected.

    ``targets`` lists the requested repo names (repeats allowed); those the
    repos table cannot resolve are reported as skipped and their records
    are left out of both outputs. With ``reject_whole_repo`` a single
    rejected record withholds every record of its fetch and repository,
    for sources where a partial batch is worse than none.
    """
    lookup = repo_id_lookup(repos)
    resolved = parsed.join(lookup, "repo_full_name").withColumn(
        "ingested_at", _ingested_at(batch_ts)
    )
    skipped = targets.distinct().join(lookup, "repo_full_name", "left_anti").select(
        F.lit(entity).alias("entity"), "repo_full_name", F.lit("repo not found").alias("reason")
    )
    split = partial(_accepted_and_rejected, entity=entity, reject_whole_repo=reject_whole_repo)
    return IngestResult(*split(resolved), skipped, resolved, split)


def ingest_repos(api_pages: DataFrame, batch_ts: dt.datetime | None = None) -> IngestResult:
    """Repos from repository pages; failed fetches (404, 403) are reported."""
    pages = api_pages.filter(F.col("entity") == "repos")
    parsed = parse_repos(pages.filter(F.col("status") == 200)).withColumn(
        "ingested_at", _ingested_at(batch_ts)
    )
    skipped = pages.filter(F.col("status") != 200).select(
        F.lit("repos").alias("entity"),
        "repo_full_name",
        F.concat(F.lit("status "), F.col("status").cast("string")).alias("reason"),
    ).distinct()
    split = partial(_accepted_and_rejected, entity="repos")
    return IngestResult(*split(parsed), skipped, parsed, split)


def ingest_entity(
    api_pages: DataFrame, repos: DataFrame, entity: str, batch_ts: dt.datetime | None = None
) -> IngestResult:
    if entity == "repos":
        return ingest_repos(api_pages, batch_ts)
    return ingest_list_entity(api_pages, repos, entity, batch_ts)


def quarantine_bad_records(api_pages: DataFrame, repos: DataFrame) -> DataFrame:
    """Every record an ingest rejects, over all entities, with its reason."""
    frames = [ingest_entity(api_pages, repos, e).rejected for e in LANDED_TABLE]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def commits_since(commits: DataFrame, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Landed commits authored at or after ``since``; NULL dates are dropped."""
    return commits.filter(F.col("committed_at") >= F.lit(since).cast("timestamp_ntz"))

