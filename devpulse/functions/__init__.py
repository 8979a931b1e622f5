"""Column expressions shared by the models: time arithmetic, buckets and text."""

from devpulse.functions.buckets import discussion_level, pr_size
from devpulse.functions.text import (
    join_repo_name,
    percent_text,
    split_labels,
    split_repo_name,
    truncate_text,
)
from devpulse.functions.time import (
    days_between,
    hours_between,
    month_start,
    ntz_literal,
    parse_utc_timestamp,
    week_start,
)

__all__ = [
    "days_between",
    "discussion_level",
    "hours_between",
    "join_repo_name",
    "month_start",
    "ntz_literal",
    "parse_utc_timestamp",
    "percent_text",
    "pr_size",
    "split_labels",
    "split_repo_name",
    "truncate_text",
    "week_start",
]
