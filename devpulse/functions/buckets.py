"""Bucketing expressions used by the pull-request and issue facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size labels of a pull request by lines added plus deleted: under 50, under 250, the rest.
PR_SIZE_LABELS = ("small", "medium", "large")
# Discussion labels of an issue by comment count: none, under 5, the rest.
DISCUSSION_LABELS = ("no discussion", "light discussion", "heavy discussion")


def pr_size(lines_added: Column | str, lines_deleted: Column | str) -> Column:
    """'small' under 50 changed lines, 'medium' under 250, else 'large'.

    The sum is taken in 64-bit integers; a NULL sum falls into 'large'.
    """
    a = F.col(lines_added) if isinstance(lines_added, str) else lines_added
    d = F.col(lines_deleted) if isinstance(lines_deleted, str) else lines_deleted
    total = a.cast("long") + d.cast("long")
    return (
        F.when(total < 50, F.lit(PR_SIZE_LABELS[0]))
        .when(total < 250, F.lit(PR_SIZE_LABELS[1]))
        .otherwise(F.lit(PR_SIZE_LABELS[2]))
    )


def discussion_level(comment_count: Column | str) -> Column:
    """'no discussion' at 0 comments, 'light discussion' under 5, else heavy.

    A NULL count falls into 'heavy discussion'.
    """
    c = F.col(comment_count) if isinstance(comment_count, str) else comment_count
    return (
        F.when(c == 0, F.lit(DISCUSSION_LABELS[0]))
        .when(c < 5, F.lit(DISCUSSION_LABELS[1]))
        .otherwise(F.lit(DISCUSSION_LABELS[2]))
    )
