"""Erasing a person from the activity tables while keeping every row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from devpulse.runs import run_concurrently, write_dataset

#: Columns that name the person of a row, and texts that may mention anyone.
PERSONAL = {
    "commits": ("author_login", "author_name", "author_email"), "pull_requests": ("author_login",), "issues": ("author_login",),
    "contributors": ("contributor_login", "contributor_name"), "review_events": ("actor_login",)}
TEXTS = {"commits": "message", "pull_requests": "title", "issues": "title"}
ERASED = "erased"


def _email(column: str) -> Column:
    return F.trim(F.lower(column))


def _mention(names: Column) -> Column:
    """A pattern for any of ``names`` in any letter case, standing alone; longer ones are tried first."""
    longest_first = F.array_sort(names, lambda a, b: F.length(b) - F.length(a))
    quoted = F.transform(longest_first, lambda name: F.concat(
        F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit("(?<![A-Za-z0-9_-])(?iu:"), F.array_join(quoted, "|"), F.lit(")(?![A-Za-z0-9_-])"))


def erase_person(tables: Mapping[str, DataFrame], login: str, root: str) -> DataFrame:
    """Write the five tables below ``root`` without the person; rows and erased rows of each.

    The person's rows carry the login, or an email that stands beside it in
    commits; they lose all names, logins and emails. Mentions of the login and
    the emails in messages and titles become 'erased'. The given tables stay as
    they are until the caller replaces them, so a run that stopped midway still
    finds every email when it is repeated.
    """
    spark = tables["commits"].sparkSession
    own = tables["commits"].filter(F.col("author_login") == login).select(_email("author_email").alias("email")).filter("email != ''")
    emails = own.agg(F.collect_set("email")).scalar()
    mention = own.agg(_mention(F.array_union(F.array(F.lit(login)), F.collect_set("email")))).scalar()

    def erase(name: str) -> tuple[str, int, int]:
        rows, personal, text = tables[name], PERSONAL[name], TEXTS.get(name)
        is_person = F.col(personal[0]) == login
        if "author_email" in personal:
            is_person = F.coalesce(is_person, F.lit(False)) | F.array_contains(emails, _email("author_email"))
        is_person = F.coalesce(is_person, F.lit(False))
        erased = {column: F.when(~is_person, F.col(column)) for column in personal}
        if text:
            erased[text] = F.regexp_replace(text, mention, F.lit(ERASED))
        changed = is_person if not text else is_person | ~F.col(text).eqNullSafe(erased[text])
        seen = Observation()
        counted = rows.withColumn("_changed", changed).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if("_changed").alias("erased"))
        write_dataset(counted.withColumns(erased).select(rows.columns), f"{root}/{name}.parquet")
        return name, seen.get["rows"], seen.get["erased"]

    counts = run_concurrently([partial(erase, name) for name in PERSONAL])
    return spark.createDataFrame(counts, "table_name string, row_count long, erased_rows long")
