"""Text expressions: rates as percentages, truncation and label lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(numerator: Column | str, denominator: Column | str) -> Column:
    """A ratio as percentage text with one decimal: '66.7%', '50%', '0%'.

    Computed in double as numerator / denominator * 100 and rounded half
    up; a trailing '.0' is dropped. A zero or NULL denominator gives '0%'.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    pct = F.round(F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0), 1)
    text = F.regexp_replace(pct.cast("string"), r"\.0$", "")
    return F.coalesce(F.concat(text, F.lit("%")), F.lit("0%"))


def truncate_text(text: Column | str, max_chars: int) -> Column:
    """The first ``max_chars`` characters (Unicode code points) of the text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.substring(t, 1, max_chars)


def split_labels(labels: Column | str) -> Column:
    """A comma-joined label list as an array; empty pieces are dropped.

    Pieces keep their spaces and case. NULL or '' gives an empty array.
    """
    t = F.col(labels) if isinstance(labels, str) else labels
    pieces = F.split(F.coalesce(t, F.lit("")), ",", -1)
    return F.filter(pieces, lambda p: p != F.lit(""))


def split_repo_name(full_name: Column | str) -> Column:
    """'owner/name' as a struct of ``owner`` and ``name`` (NULL parts if absent)."""
    t = F.col(full_name) if isinstance(full_name, str) else full_name
    return F.struct(
        F.nullif(F.split_part(t, F.lit("/"), F.lit(1)), F.lit("")).alias("owner"),
        F.nullif(F.split_part(t, F.lit("/"), F.lit(2)), F.lit("")).alias("name"),
    )


def join_repo_name(owner: Column | str, name: Column | str) -> Column:
    """Owner and name back into 'owner/name'."""
    o = F.col(owner) if isinstance(owner, str) else owner
    n = F.col(name) if isinstance(name, str) else name
    return F.concat_ws("/", o, n)
