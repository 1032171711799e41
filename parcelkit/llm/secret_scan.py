"""Finding credentials in texts, including parts that only mean something together.

Some credentials are recognisable alone: a value assigned to a name such as ``password``, an access
key id, a long hexadecimal string. Others are weak on their own: a bare 40-character key, a login
name, a service address. Those are reported only when their complement lies within the same scope, a
stretch of ``scope`` characters: a bare key next to an identifier, a login next to a secret, an
address next to both. The parts meet in an interval join on (document, stretch), where each stretch
carries only its first and last part of each role, so many parts in one place don't multiply.

Spans count code points, end exclusive. A null text has no spans. Rows with equal id and text have
equal spans. All of it is DataFrame work on the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshot import materialize
from .text import row_key

#: Kind, pattern, and the group and length that a match must have to count.
STRONG = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    ("login", r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 1, 3),
    ("endpoint", r"""[A-Za-z][A-Za-z0-9+.-]*://[^\x20\x09-\x0D"'<>]+""", 0, 8),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
#: What each kind contributes, and what must be near a weak one.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "key": "secret", "login": "identifier",
         "endpoint": "endpoint"}
NEEDS = {"key": ["identifier"], "login": ["secret"], "endpoint": ["identifier", "secret"]}


def spans_of(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` as (start, kind number, end), leftmost first and never overlapping.

    What lies between the matches gives their places: a running sum over gap and match lengths.
    Matches whose ``group`` is shorter than ``least`` are dropped after matching, so they still use
    up their text.
    """
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("held"))
    number = KINDS.index(kind)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + m["size"]).alias("end"))
        return F.struct(
            (start + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(m["held"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(none)


def written(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts whose complement starts within ``scope`` characters, as (key, linked spans).

    ``parts`` has (key, start, kind, end). Stretches are ``scope`` long, so a part in the same stretch
    is always near enough, and in a neighbouring one the nearest part decides.
    """
    role = reduce(lambda c, k: c.when(F.col("kind") == KINDS.index(k), ROLES[k]), KINDS[1:],
                  F.when(F.col("kind") == 0, ROLES[KINDS[0]]))
    placed = parts.distinct().withColumn("role", role).withColumn("stretch", F.floor(F.col("start") / scope))
    near = (
        placed.groupBy("key", "stretch", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .select("key", "role", "first", "last", F.explode(F.array(
            F.col("stretch") - 1, F.col("stretch"), F.col("stretch") + 1)).alias("stretch"))
        .withColumnRenamed("role", "other")
    )
    within = (F.col("first") - scope <= F.col("start")) & (F.col("start") <= F.col("last") + scope)
    roles = (
        placed.where(F.col("kind") >= len(STRONG)).join(near, ["key", "stretch"]).where(within)
        .groupBy("key", "start", "kind", "end").agg(F.collect_set("other").alias("others"))
    )
    complete = reduce(lambda a, b: a | b, [
        (F.col("kind") == KINDS.index(k)) & F.forall(F.array(*map(F.lit, need)), lambda r: F.array_contains("others", r))
        for k, need in NEEDS.items()])
    return (roles.where(complete).groupBy("key")
            .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked")))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 240) -> DataFrame:
    """One row per document: its id, ``strong`` and ``linked`` spans, each an array of
    (start, kind number in :data:`KINDS`, end)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    strong = F.concat(*[spans_of(text, *s) for s in STRONG])
    weak = F.concat(*[spans_of(text, *s) for s in WEAK])
    apart = F.filter("__weak", lambda w: ~F.exists(
        "strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    found = materialize(
        docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), strong.alias("strong"),
                    weak.alias("__weak"))
        .withColumn("weak", apart).drop("__weak"), "secret-spans")
    parts = (found.where((F.size("weak") > 0) & (F.size("weak") + F.size("strong") > 1))
             .select("key", F.explode(F.concat("weak", "strong")).alias("s")).select("key", "s.*"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return (found.join(linked_parts(parts, scope), "key", "left")
            .select(F.col("id").alias(id_col), "strong", F.coalesce("linked", none).alias("linked")))
