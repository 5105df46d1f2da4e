"""Finding leaked credentials, also those whose parts are harmless alone.

Strong secrets are spans that one pattern proves: a named assignment, a cloud access
identifier, a long hexadecimal string.  Weak candidates (a user or client name, a random
looking token, a service address) are too common to report alone.  Their positions are
joined per text with the parts they need: a token and an identifier within ``scope``
characters of each other make a credential, and so does an endpoint beside such a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents

SCOPE = 300

# Kind: pattern, the capture group whose length counts, and the least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
WEAK = {
    "identifier": (r"""(?i)\b((?:user(?:name)?|login|account|client_?id|key_?id)["']?"""
                   r"""\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,})""", 1, 1),
    # Of any length, with a digit, an upper and a lower case letter.
    "material": (r"(?<![A-Za-z0-9+/_=-])((?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])"
                 r"(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}+)", 1, 20),
    "endpoint": (r"\b((?:https?|ftp|ssh|jdbc:\w{1,20}|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)"
                 r"""://[^\x00-\x20"'<>]+)""", 1, 1),
}
# Which part of a credential a span can be.
PART = {"assign": "secret", "hex": "secret", "material": "secret",
        "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
KIND_ORDER = ["assign", "access", "hex", "identifier", "material", "endpoint"]


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """The text before each match, the match and its measured group, in text order."""
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.when(text.rlike(pattern), F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("hit"), part.alias("part")),
        lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("no"),
                              F.length(m.gap).alias("gap"), F.length(m.hit).alias("size"),
                              F.length(m.part).alias("measure"))))


def credential_spans(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per reported span: ``doc_id, text_hash, kind, start, end`` in code points,
    end excluded.

    Strong kinds are always reported, weak ones only next to what completes them.
    Null and empty texts have no spans; rows that repeat an id and text report once.
    """
    text = F.col(text_col)
    none = F.array().cast("array<struct<kind:string,no:int,gap:int,size:int,measure:int>>")
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.concat(*[F.coalesce(_matches(text, kind, pattern, group), none)
                   for kind, (pattern, group, _) in (STRONG | WEAK).items()]).alias("found")
    ).where(F.size("found") > 0).distinct().select("doc_id", "text_hash", F.inline("found"))

    # Gaps and matches alternate, so running sums give the positions.
    in_order = (Window.partitionBy("doc_id", "text_hash", "kind").orderBy("no")
                .rowsBetween(Window.unboundedPreceding, 0))
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in (STRONG | WEAK).items() for x in (k, n)])
    part = F.create_map(*[F.lit(x) for pair in PART.items() for x in pair])
    spans = (found.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0)))
                              .over(in_order))
             .where(F.col("measure") >= least[F.col("kind")])
             .select("doc_id", "text_hash", "kind", part[F.col("kind")].alias("part"),
                     (F.col("end") - F.col("size")).alias("start"), "end"))

    # Interval join by nearest neighbours: one ordered pass per text instead of all pairs.
    text_order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end", "kind")
    before = text_order.rowsBetween(Window.unboundedPreceding, -1)
    after = text_order.rowsBetween(1, Window.unboundedFollowing)

    def near(is_part: Column) -> Column:
        return F.coalesce(
            F.col("start") - F.max(F.when(is_part, F.col("end"))).over(before) <= scope,
            F.lit(False)) | F.coalesce(
            F.min(F.when(is_part, F.col("start"))).over(after) - F.col("end") <= scope,
            F.lit(False))

    needed = F.when(F.col("part") == "secret", near(F.col("part") == "identifier")).when(
        F.col("part") == "identifier", near(F.col("part") == "secret")).otherwise(False)
    paired = spans.withColumn("paired", needed)
    linked = paired.withColumn("linked", F.col("paired") | (
        (F.col("part") == "endpoint") & near(F.col("paired"))))
    return (linked.where(F.col("linked") | F.col("kind").isin(list(STRONG)))
            .select("doc_id", "text_hash", "kind", "start", "end"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of sorted (start, rank, kind, end) structs, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, and all spans as text."""
    docs = documents(spark, root).select("doc_id", "text")
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    per_doc = (credential_spans(docs).groupBy("doc_id", "text_hash").agg(F.array_sort(
        F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("all")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    spans = F.coalesce("all", F.array().cast(
        "array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>"))
    strong = F.filter(spans, lambda s: s.kind.isin(list(STRONG)))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return rows.join(per_doc, ["doc_id", "text_hash"], "left").select(
        "doc_id", *[count(k) for k in STRONG],
        F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(spans).alias("spans"))
