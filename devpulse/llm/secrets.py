"""Credentials in text: sure finds, and weak ones confirmed by their other parts.

Three kinds of span are always reported: values assigned to a secret's name
(``assign``), access key identifiers (``access``) and long hexadecimal runs
(``hex``). A credential often comes in parts, though: an identifier or user
name, a secret that has no telling name, and the endpoint both are for. Such
a weak part is reported only when its complements stand within ``scope``
characters of it: an identifier (``user``) near a secret, a mixed-character
string (``opaque``) near an identifier, an ``endpoint`` near both.

Positions count code points, the end is exclusive. Null texts count as
empty. Rows that repeat are reported as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.expressions import let

#: kind: pattern, least length, group whose length counts, role in a credential.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               6, 2, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 20, 0, "id"),
    "hex": (r"[0-9a-f]{24,}", 24, 0, "secret"),
    "user": (r"""(?i)\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+_.-]{3,}""",
             0, 0, "id"),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
               r"[A-Za-z0-9+/_-]{20,}={0,2}", 0, 0, "secret"),
    "endpoint": (r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+", 0, 0, "endpoint"),
}
BASE = ("assign", "access", "hex")


def _matches(text: Column, kind: str) -> Column:
    """Per match: kind, its place, characters before it since the last one, its length."""
    pattern, least, group, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    telling = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    each = let(F.struct(found.alias("found"), telling.alias("telling"), gaps.alias("gaps")), lambda m: F.transform(
        m["found"], lambda whole, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"),
            F.length(F.get(m["gaps"], i)).alias("gap"), F.length(whole).alias("length"),
            (F.length(F.get(m["telling"], i)) >= least).alias("valid"))))
    return F.when(text.rlike(pattern), each)


def find_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: key and ``found``, its spans as (start, order, kind, end).

    Identifiers, secrets and endpoints meet in an interval join within each
    text, run as one sweep in order of position: a part is in scope of an
    earlier one that reaches within ``scope`` of its start, or of a later one
    that starts within ``scope`` of its end.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast("array<struct<kind:string,place:int,gap:int,length:int,valid:boolean>>")
    matches = F.concat(*(F.coalesce(_matches(F.col("_text"), kind), nothing) for kind in KINDS))
    rows = (
        docs.select(F.col(key), body.alias("_text"))
        .select(F.col(key), F.monotonically_increasing_id().alias("_row"), matches.alias("_matches"))
        .select(F.col(key), "_row", F.explode_outer("_matches").alias("_m"))
        .select(F.col(key), "_row", "_m.*")
    )
    run = Window.partitionBy("_row", "kind").orderBy("place")
    roles = F.create_map(*(F.lit(x) for kind, spec in KINDS.items() for x in (kind, spec[3])))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    spans = (
        rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(run).cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("role", F.when(F.col("valid"), roles[F.col("kind")]))
    )
    before = Window.partitionBy("_row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("_row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)

    def near(role: str) -> Column:
        reach = F.max(F.when(F.col("role") == role, F.col("end"))).over(before)
        next_ = F.min(F.when(F.col("role") == role, F.col("start"))).over(after)
        return F.coalesce(reach >= F.col("start") - scope, F.lit(False)) | F.coalesce(
            next_ <= F.col("end") + scope, F.lit(False))

    linked = spans.withColumn("_id", near("id")).withColumn("_secret", near("secret"))
    kept = F.col("valid") & (
        F.col("kind").isin(*BASE)
        | F.when(F.col("role") == "id", F.col("_secret"))
        .when(F.col("role") == "secret", F.col("_id"))
        .otherwise(F.col("_id") & F.col("_secret")))
    span = F.struct("start", order[F.col("kind")].alias("order"), "kind", "end")
    return linked.groupBy("_row").agg(
        F.first(key).alias(key), F.sort_array(F.collect_list(F.when(kept, span))).alias("found")).drop("_row")


def spans_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, *, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """Counts of the sure kinds, a digest of their spans and the text of all spans."""
    found = F.col("found")
    base = F.filter(found, lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, key=key, text=text, scope=scope).select(
        key, *map(count, BASE), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(found).alias("spans"))
