"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is a number of equal blocks of words, small enough that the smallest
source wins many.  Sainte-Laguë's rule hands them to the sources one by one, by
the highest quotient target / (2k + 1), and deals each source's blocks to the
shards in turn, so every shard has an integer quota per source.
Within a source, a seeded hash puts the documents in a random but repeatable
line.  One shard after the other takes its quota of blocks from that line,
starting over at its end when the quotas are larger than the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.tables import read_documents, stage

WORD = r"[^\x20\x09-\x0D]+"
# A source is repeated at most this often.
MOST_REPEATS = 3
# The mix has at least this many blocks, and the smallest target at least LEAST_WON of them.
BLOCKS = 32768
LEAST_WON = 256
# Each source's line is cut into this many stretches, so no task sorts a whole source.
STRETCHES = 1024


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: source_size, weight (1, 2, 3 repeating) and target words.

    A target stops at MOST_REPEATS times the source's size; what is left over
    is shared again by weight.  With the sources in order of cap / weight, the
    capped ones come first, and the level the others reach is the largest
    (words left) / (weights left) along that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = lambda total, taken: F.sum(total).over(everything) - F.coalesce(F.sum(taken).over(before), F.lit(0))
    return (totals.withColumn("weight", (order - 1) % 3 + 1)
            .withColumn("cap", MOST_REPEATS * F.col("source_size"))
            .withColumn("level", left("source_size", "cap") / left("weight", "weight"))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "weight", "cap",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def block_quotas(targets: DataFrame, blocks: int = BLOCKS, shards: int = 8) -> DataFrame:
    """Blocks per shard and source: shard, source, quota, and the words in a block.

    The k-th block of a source has the quotient target / (2k + 1); the highest
    win, ``blocks`` of them or as many as give the smallest target LEAST_WON.
    A source's wins differ from its share of the blocks by no more than
    (sources * share + 1) / 2.  So only the quotients within that range are
    ranked, about two per source, however many blocks there are.
    """
    everything = Window.partitionBy()
    share = F.col("target") / F.col("total")
    wins = lambda spare: F.floor(share * (F.col("blocks") + spare * F.col("sources") / 2) + 0.5)
    sized = (targets.where("target > 0").withColumn("total", F.sum("target").over(everything))
             .withColumn("sources", F.count("*").over(everything))
             .withColumn("blocks", F.greatest(F.lit(blocks).cast("long"), F.ceil(
                 LEAST_WON * F.col("total") / F.min("target").over(everything)))))
    # One more on either side covers rounding.
    sure = (sized.withColumn("sure", F.greatest(F.lit(0).cast("long"), wins(-1) - 1))
            .withColumn("open", F.col("blocks") - F.sum("sure").over(everything)))
    quotient = F.col("target") / (2 * F.col("k") + 1)
    ranked = F.row_number().over(Window.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "k"))
    won = (sure.withColumn("k", F.explode(F.sequence("sure", wins(1) + 1)))
           .withColumn("quotient", quotient).withColumn("rank", ranked).groupBy("source")
           .agg((F.first("sure") + F.count_if(F.col("rank") <= F.col("open"))).alias("won"),
                (F.first("total") / F.first("blocks")).alias("block_words")))
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    dealt = lambda end: F.floor((end + shards - 1 - F.col("shard")) / shards)
    return (won.withColumn("start", F.coalesce(F.sum("won").over(earlier), F.lit(0)))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .select("shard", "source", (dealt(F.col("start") + F.col("won")) - dealt(F.col("start"))).alias("quota"),
                    "block_words"))


def mix_sources(docs: DataFrame, blocks: int = BLOCKS, shards: int = 8, seed: int = 7,
                id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Columns: doc_id, size (words), source_size, target (the source's), taken
    (words taken, repeats counted; at most three times the size), shard_words
    (how many of those go to each shard).  A null text
    has no words, and a null source is a source of its own, last in order.
    Repeated rows count as separate documents.  Without any words the targets
    are null or 0 and nothing is taken.  An empty table gives an empty result.
    """
    sizes = stage(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_column, F.lit(seed)).alias("draw")), "document_sizes")
    targets = source_targets(sizes)
    so_far = F.sum("quota").over(Window.partitionBy("source").orderBy("shard")) * F.col("block_words")
    quotas = (block_quotas(targets, blocks, shards).select(F.col("source").alias("winner"), so_far.alias("end"))
              .groupBy("winner").agg(F.array_sort(F.collect_list(F.round("end").cast("long"))).alias("ends")))
    # Where in the source's line each shard's blocks end.
    ends = F.coalesce("ends", F.array_repeat(F.lit(0).cast("long"), shards))
    targets = targets.join(quotas, F.col("source").eqNullSafe(F.col("winner")), "left").select(
        F.col("source").alias("owner"), "source_size", "target",
        F.transform(ends, lambda end: F.least(end, "cap")).alias("ends"))
    stretch = F.pmod(F.shiftright("draw", 20), F.lit(STRETCHES)).alias("stretch")
    sizes = sizes.withColumn("stretch", stretch)
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("source", "stretch").agg(F.sum("size").alias("length"))
              .withColumn("begins", F.coalesce(F.sum("length").over(earlier), F.lit(0))))
    starts = stage(starts.join(targets, F.col("source").eqNullSafe(F.col("owner"))).select(
        "owner", F.col("stretch").alias("part"), "begins", "source_size", "target", "ends"), "source_line")
    line = (Window.partitionBy("source", "stretch").orderBy("draw", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("offset", F.coalesce(F.sum("size").over(line), F.lit(0)))
    before = F.col("begins") + F.col("offset")
    taken = lambda end: (F.floor(end / F.col("source_size")) * F.col("size") + F.greatest(
        F.lit(0), F.least(end % F.col("source_size") - before, F.col("size")))).cast("long")
    up_to = F.when(F.col("source_size") > 0, F.transform("ends", taken)).otherwise(F.col("ends"))
    here = F.col("source").eqNullSafe(F.col("owner")) & (F.col("stretch") == F.col("part"))
    return (placed.join(starts, here).withColumn("up_to", up_to)
            .select("doc_id", "size", "source_size", "target", F.element_at("up_to", -1).alias("taken"),
                    F.transform("up_to", lambda n, shard: n - F.when(shard > 0, F.get("up_to", shard - 1)).otherwise(0))
                    .alias("shard_words")))


def apply_mix(docs: DataFrame, id_column: str = "doc_id", **options: object) -> DataFrame:
    """``docs`` as the mix takes them: left out, once, or repeated up to three times.

    Documents stay whole: the one document per source that the last block
    cuts is taken when at least half of it lies inside.  Documents without
    words add nothing to a mix and are left out.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (mix_sources(docs, id_column=id_column, **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max(copies).alias("_copies")).where("_copies > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    return (rows.join(taken, rows["id"].eqNullSafe(taken["_taken_id"]))
            .select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*"))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that the sources' words come near their weights."""
    return mix_sources(read_documents(spark, tables_dir))
