"""Mix sources to target weights, in whole documents and reproducibly.

Every source is cut into blocks by a hash of the document id. A source's target says how many
times all its blocks are taken and how many more are drawn from a random permutation. The
drawn blocks are dealt to the output shards by a splitting tree: each node sends a random half
of its blocks left, which is a multivariate hypergeometric draw of the sources' quotas, so
every shard gets its exact number of blocks and a faithful sample of the mix. Rows are then
shuffled within their shard. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source: ``source``, its ``number``, ``source_size`` and ``target``.

    Sources in code point order (null last) weigh ``weights``, repeated as often as needed. The
    targets share the size of the whole corpus by weight, but none exceeds three times its
    source; what that leaves over is shared again among the others. So all sources below their
    limit get the same number of words per unit of weight. That level is found from running
    totals over the sources, sorted by the level at which each reaches its limit. There is one
    row per source, so these windows stay small at any corpus size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights)))
        .withColumn("full_at", MAX_REPEATS * F.col("source_size") / F.col("weight"))
    )
    rise = Window.orderBy("full_at", "number")
    full = F.coalesce(F.sum("source_size").over(rise.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rise.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        totals.withColumn("level", (F.sum("source_size").over(everything) - MAX_REPEATS * full) / open_weight)
        .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "number", "level"))).over(everything)["level"])
        .select("source", "number", "source_size", (F.least("full_at", "level") * F.col("weight")).alias("target"))
    )


def planned_blocks(rows: DataFrame, seed: int) -> DataFrame:
    """How often each block is taken: ``passes`` times, and once more as far as ``rest`` reaches.

    ``before`` is the size of the source's blocks that come earlier in its permutation.
    """
    permuted = Window.partitionBy("number").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    return (
        rows.groupBy("number", "block")
        .agg(F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("before", F.sum("block_size").over(permuted) - F.col("block_size"))
        .withColumn("passes", F.coalesce(F.expr("cast(floor(target / nullif(source_size, 0)) as int)"), F.lit(0)))
        .select("number", "block", "before", "passes", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"))
    )


def dealt_blocks(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal every copy of every taken block to one of ``2 ** levels`` shards.

    Each node of the tree sends a random half of its blocks to either side. Returns the blocks
    with ``deals``, the copy number and shard of each copy.
    """
    copies = F.col("passes") + F.when(F.col("before") < F.col("rest"), 1).otherwise(0)
    dealt = (
        blocks.where(copies > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("shard", F.lit(0))
    )
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64("number", "block", "copy", F.lit(seed + level)), "number", "block", "copy"))
        right = 2 * drawn > F.count("*").over(node) + F.col("shard") % 2
        dealt = dealt.withColumn("right", right).withColumn("shard", 2 * F.col("shard") + F.col("right").cast("int"))
    return dealt.groupBy("number", "block").agg(
        *(F.first(c).alias(c) for c in ("before", "passes", "rest")), F.collect_list(F.struct("copy", "shard")).alias("deals")
    )


def mix(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), levels: int = 4, blocks: int = 4096, seed: int = 17
) -> DataFrame:
    """Where each document goes: ``row`` (its columns), ``size`` in words, ``source_size``, ``target`` and ``deals``.

    ``deals`` has the copy number and output shard of each time the mix takes the document. The
    sources are cut into about ``blocks`` blocks in all, in proportion to their size. The last
    block drawn from a source is taken document by document, to come as close to the target as
    whole documents can. Null and empty texts have no words and follow their block; a source
    without words is not taken. Rows that repeat an id are documents of their own.
    """
    sized = documents.select(F.struct("*").alias("row")).select(
        "row",
        F.col("row.source").alias("source"),
        F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    share = F.col("source_size") / F.sum("source_size").over(Window.partitionBy())
    targets = source_targets(sized, weights).withColumn("cut", F.greatest(F.ceil(blocks * share), F.lit(1)))
    rows = (
        sized.alias("s")
        .join(targets.alias("t"), F.expr("s.source <=> t.source"))
        .select("row", "size", "number", "source_size", "target", F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), "cut").alias("block"))
    )
    dealt = dealt_blocks(planned_blocks(rows, seed), levels, seed)
    in_block = Window.partitionBy("number", "block").orderBy(F.xxhash64("row.doc_id", F.lit(seed + 1)), "row.doc_id")
    return (
        rows.join(dealt, ["number", "block"], "left")
        .withColumn("reach", F.col("before") + F.sum("size").over(in_block) - F.col("size") / 2)
        .withColumn("deals", F.expr("filter(deals, d -> d.copy <= passes or reach <= rest)"))
        .select("row", "size", "source_size", "target", F.coalesce("deals", F.expr("cast(array() as array<struct<copy: int, shard: int>>)")).alias("deals"))
    )


def mixed_documents(documents: DataFrame, levels: int = 4, seed: int = 17) -> DataFrame:
    """The documents of the mix, repeats included, shuffled within each output shard."""
    return (
        mix(documents, levels=levels, seed=seed)
        .select("row", F.explode("deals").alias("deal"))
        .repartition(2**levels, "deal.shard")
        .sortWithinPartitions("deal.shard", F.xxhash64("row.doc_id", "deal.copy", F.lit(seed + 2)))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of its source, and
    ``taken``, the words that the mix takes of it with repeats counted.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    # Only the size is needed below, so the text is dropped before anything is shuffled.
    return mix(documents).select(
        "row.doc_id", "size", "source_size", "target", (F.size("deals") * F.col("size")).alias("taken")
    )
