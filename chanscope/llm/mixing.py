"""Mixing sources to target weights, word for word.

Each source gets a share of the whole corpus by weight, at most ``max_repeats`` times
its own size.  Its documents are laid out in a keyed random order, pass after pass,
until the share is used up, and that stream is cut into blocks of equal word counts.

A splitting tree then deals the blocks to output shards: each node divides its block
quotas between two halves by a multivariate hypergeometric draw, as if all its blocks
had been shuffled and cut in the middle, so quotas stay exact at every level and no
global shuffle of the text is needed.  Each shard draws its quota from the source's
permuted block numbers, disjoint from all other shards, and is shuffled locally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents, word_count

WEIGHT_CYCLE = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 64
BLOCKS_PER_SHARD = 64
ROWS_PER_RUN = 100_000


def uniform(seed: int, *keys: Column) -> Column:
    """A reproducible number in [0, 1) for these key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def target_sizes(sizes: DataFrame, max_repeats: int = MAX_REPEATS,
                 weights: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Adds each source's ``target`` and its ``place`` in the order of sources.

    Sources in code-point order, null last, get the weights in turn.  A source whose
    share would pass ``max_repeats`` times its size stops there and the others share
    the excess by weight.  The sources that stop are those with the smallest cap per
    unit of weight, so one ordered pass finds them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
                .withColumn("weight", cycle[F.col("place") % len(weights)])
                .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
                .withColumn("ratio", F.col("cap") / F.col("weight")))
    order = Window.orderBy("ratio", "place")
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    # The level is right at the first source whose cap lies above it and falls from there.
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level")))
                        .over(whole))
            .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("level"),
                                                            "cap")))
            .drop("weight", "cap", "ratio", "level"))


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` to ``shards`` shards (a power of two).

    Returns ``source, shard, first_block, last_block`` (end excluded): disjoint ranges
    of the source's permuted block numbers that together cover all its blocks.
    """
    node = quotas.agg(F.array_sort(F.collect_list(F.struct(
        "place", "source", F.col("blocks").cast("long").alias("blocks")))).alias("quota")
    ).select(F.lit(0).cast("long").alias("shard"), "quota")

    def halve(level: int) -> Column:
        """Per source the number of blocks that go to the left half of a node."""
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda n, q: n + q.blocks)

        def deal(state: Column, q: Column) -> Column:
            # One block at a time: it goes left with the share of left places still open.
            def place(s: Column, i: Column) -> Column:
                left = uniform(seed, F.lit(level), F.col("shard"), q.place, i) * s["open"] < s.left
                return F.struct((s.left - left.cast("long")).alias("left"),
                                (s["open"] - 1).alias("open"))
            after = F.aggregate(
                F.when(q.blocks > 0, F.sequence(F.lit(1).cast("long"), q.blocks))
                .otherwise(F.array().cast("array<bigint>")),
                F.struct(state.left.alias("left"), state["open"].alias("open")), place)
            return F.struct(after.left.alias("left"), after["open"].alias("open"),
                            F.array_append(state.taken, state.left - after.left).alias("taken"))

        start = F.struct(F.ceil(total / 2).cast("long").alias("left"), total.alias("open"),
                         F.array().cast("array<bigint>").alias("taken"))
        return F.aggregate("quota", start, deal, lambda s: s.taken)

    for level in range(int(math.log2(shards))):
        part = lambda side: F.zip_with("quota", "left", lambda q, n: F.struct(
            q.place.alias("place"), q.source.alias("source"),
            (n if side == 0 else q.blocks - n).alias("blocks")))
        node = (node.withColumn("left", halve(level))
                .select(F.explode(F.array(
                    F.struct((F.col("shard") * 2).alias("shard"), part(0).alias("quota")),
                    F.struct((F.col("shard") * 2 + 1).alias("shard"), part(1).alias("quota")),
                )).alias("node")).select("node.*"))
    in_order = Window.partitionBy("place").orderBy("shard")
    return (node.select("shard", F.inline("quota"))
            .withColumn("last_block", F.sum("blocks").over(in_order))
            .select("place", "source", "shard",
                    (F.col("last_block") - F.col("blocks")).alias("first_block"), "last_block"))


def mix_plan(docs: DataFrame, shards: int = SHARDS, seed: int = 0,
             max_repeats: int = MAX_REPEATS, weights: tuple[int, ...] = WEIGHT_CYCLE,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
             ) -> DataFrame:
    """Where each document goes: one row per document and pass over its source.

    Columns: ``doc`` (the whole input row), ``doc_id, source, size`` (words),
    ``source_size, target``, ``row`` (tells rows that repeat an id apart), ``pass_no``,
    ``taken`` (words taken in this pass) and ``shard`` (null when nothing is taken).  A source's taken words add up to its target
    rounded to whole words: the last document of its share is cut there.  A document
    without words takes part with size 0; null sources form one source; sources without
    words get target 0; an empty table gives no rows.
    """
    sizes = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"),
                        F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    targets = target_sizes(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")),
        max_repeats, weights)
    block_words = F.greatest(F.lit(1.0), F.sum("target").over(Window.partitionBy())
                             / (shards * BLOCKS_PER_SHARD))
    targets = (targets.withColumn("words", F.round("target").cast("long"))
               .withColumn("block_words", block_words)
               .withColumn("blocks", F.ceil(F.col("words") / F.col("block_words"))))

    # A source's documents in keyed random order, as runs small enough to sort, with
    # the run totals summed up first so that no task needs a whole source.
    by_source = sizes.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    ).select("d.*", *[f"t.{c}" for c in ("place", "source_size", "target", "words",
                                         "block_words", "rows")])
    keyed = (by_source.withColumn("key", uniform(seed, F.lit("order"), F.col("doc_id")))
             .withColumn("run", F.floor(F.col("key") * F.ceil(F.col("rows") / ROWS_PER_RUN))))
    runs = (keyed.groupBy("place", "run").agg(F.sum("size").alias("run_size"))
            .withColumn("run_start", F.sum("run_size").over(
                Window.partitionBy("place").orderBy("run")) - F.col("run_size"))
            .drop("run_size"))
    in_run = Window.partitionBy("place", "run").orderBy("key", "doc_id", "size")
    laid = (keyed.withColumn("row", F.row_number().over(in_run))
            .withColumn("start", F.sum("size").over(
                in_run.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(runs, ["place", "run"])
            .withColumn("start", F.col("start") + F.col("run_start")))
    last_pass = F.when(F.col("source_size") > 0,
                       F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    copies = (laid.withColumn("pass_no", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)))
              .withColumn("at", F.col("pass_no") * F.col("source_size") + F.col("start"))
              .withColumn("taken", F.greatest(F.lit(0), F.least(
                  "size", F.col("words") - F.col("at"))))
              .withColumn("block", F.when(F.col("taken") > 0,
                                          F.floor(F.col("at") / F.col("block_words")))))

    quotas = shard_quotas(targets.select("place", "source", "blocks"), shards, seed)
    drawn = quotas.where("last_block > first_block").select(
        "place", "shard", F.explode(F.sequence("first_block", F.col("last_block") - 1))
        .alias("turn"))
    permuted = (targets.where("blocks > 0")
                .select("place", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.col("blocks") - 1)).alias("block"))
                .withColumn("turn", F.row_number().over(Window.partitionBy("place").orderBy(
                    uniform(seed, F.lit("block"), F.col("place"), F.col("block")), "block")) - 1))
    block_shards = permuted.join(drawn, ["place", "turn"]).select("place", "block", "shard")
    return (copies.join(block_shards, ["place", "block"], "left")
            .select("doc", "doc_id", "source", "size", "source_size", "target",
                    F.struct("place", "run", "row").alias("row"), "pass_no", "taken", "shard"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    parts = F.split(text, r"[\x20\x09-\x0D]+", (n + lead + 1).cast("int"))
    rest = F.when(F.size(parts) > n + lead, F.length(F.element_at(parts, -1))).otherwise(0)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - rest))


def mix(docs: DataFrame, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each time a document is used.

    Rows come range-partitioned by shard and in random order within it, so writing the
    result gives each shard its locally shuffled files.  Documents outside the mix and
    those without words are left out; the document at the end of a source's share is cut
    after its last taken word.
    """
    text = F.col("doc").getField(text_col)
    uses = (mix_plan(docs, shards, seed, id_col=id_col, text_col=text_col,
                     source_col=source_col, **options)
            .where("taken > 0")
            .withColumn("order", uniform(seed, F.lit("shard"), F.col("doc_id"), F.col("pass_no")))
            .withColumn("text", F.when(F.col("taken") < F.col("size"),
                                       first_words(text, F.col("taken"))).otherwise(text)))
    return (uses.repartitionByRange("shard", "order").sortWithinPartitions("shard", "order")
            .select(*[F.col("text").alias(c) if c == text_col else F.col("doc").getField(c).alias(c)
                      for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, and the
    shards they go to."""
    uses = mix_plan(documents(spark, root))
    return (uses.groupBy("doc_id", "source", "row", "size", "source_size", "target")
            .agg(F.sum("taken").cast("long").alias("taken"),
                 F.array_sort(F.collect_set("shard")).alias("shards"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "shards"))
