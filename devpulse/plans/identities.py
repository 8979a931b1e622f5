"""Which logins and emails belong to one person.

A commit that carries a login and an email ties the two together, and chains
of such commits tie all their identities to one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components

#: First letter of a login's and an email's node; in this order the least node names the person.
_LOGIN, _EMAIL = "0", "1"


def _node(kind: str, text: Column) -> Column:
    """The identity as a graph node; null for texts without a visible character."""
    return F.when(text.rlike(r"\S"), F.concat(F.lit(kind), text))


def resolve_author_identities(commits: DataFrame) -> DataFrame:
    """Each login and email with its person and that person's distinct commits.

    Logins are compared as they are, emails in lower case without outer
    spaces. The person is named by the smallest login, or the smallest email
    where there is none.
    """
    rows = commits.select(
        "sha", _node(_LOGIN, F.col("author_login")).alias("login"),
        _node(_EMAIL, F.trim(F.lower("author_email"))).alias("email"))
    pairs = rows.select("login", "email").distinct()
    nodes = pairs.select(F.explode(F.array_compact(F.array("login", "email"))).alias("node")).distinct()
    linked = connected_components(pairs.dropna().select(F.col("login").alias("a"), F.col("email").alias("b")))
    people = nodes.join(linked, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    # Both identities of a commit are the same person's, so one of them finds it.
    shas = rows.select("sha", F.coalesce("login", "email").alias("node")).dropna(subset=["node"]).distinct()
    counts = shas.join(people, "node").select("root", "sha").distinct().groupBy("root").agg(
        F.count("sha").alias("person_commits"))
    text = lambda node: F.substring(node, 2, 2**31 - 1)
    return people.join(counts, "root", "left").select(
        F.when(F.col("node").startswith(_LOGIN), "login").otherwise("email").alias("kind"),
        text("node").alias("identity"), text("root").alias("person"),
        F.coalesce("person_commits", F.lit(0)).alias("person_commits"))
