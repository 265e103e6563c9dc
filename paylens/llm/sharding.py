"""Sharding by fixed virtual slots.

Every record hashes into one of SLOTS virtual slots, for good.  Shards own
slots, and a small versioned table says which.  Rebalancing weighs the slots
and adds an edited version to that table; records never hash anew.  Equal
texts share a slot, so copies are stored together.  A slot heavier than a fixed
share of the corpus is divided by text into parts, which spread over the
shards.  Only copies of a text that would overfill a whole shard are separated.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.tables import read_documents, stage
from paylens.session import new_run_dir

SLOTS = 4096
# A slot part holds at most about this share of all bytes and of all rows.
PART_SHARE = 1 / 32
# Rebalancing takes the smallest slots of every shard, up to this share, to level the rest.
LEVELLING = 0.02
# Rows of a shard are numbered in this many stretches, so no task sorts a whole shard.
STRETCHES = 1024
# ``parts`` is the number of parts that the slot is divided into.
MAP_COLUMNS = "virtual_slot int, slot_part int, parts int, shard int, map_version int"

Part = tuple[int, int]


def first_map(weights: dict[Part, int], shards: int) -> dict[Part, int]:
    """Version 1 of the map: slots dealt to the shards in turn."""
    return {part: sum(part) % shards for part in weights}


def rebalance(slot_map: dict[Part, int], weights: dict[Part, int], shards: int) -> dict[Part, int]:
    """The next version of ``slot_map``: near-equal weights, few slots moved.

    Shards above the mean give away the largest slots that fit their surplus,
    and every shard a few of its smallest; the lightest shards take them,
    heaviest first.  A new shard starts empty.
    """
    load = [0] * shards
    owned: dict[int, list[Part]] = {s: [] for s in range(shards)}
    moving = []
    for part, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        shard = slot_map.get(part, shards)
        if shard < shards:
            load[shard] += weight
            owned[shard].append(part)
        else:
            moving.append(part)
    mean = sum(weights.values()) / shards
    for shard, parts in owned.items():
        for part in parts:
            if weights[part] <= load[shard] - mean:
                load[shard] -= weights[part]
                moving.append(part)
        small, gone = load[shard] - LEVELLING * mean, set(moving)
        for part in reversed([p for p in parts if p not in gone]):
            if load[shard] - weights[part] < small:
                break
            load[shard] -= weights[part]
            moving.append(part)
    edited = {p: s for p, s in slot_map.items() if p in weights and s < shards}
    lightest = [(load[s], s) for s in range(shards)]
    heapq.heapify(lightest)
    for part in sorted(moving, key=lambda p: (-weights[p], p)):
        total, shard = heapq.heappop(lightest)
        edited[part] = shard
        heapq.heappush(lightest, (total + weights[part], shard))
    return edited


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[Part, int], dict[int, int]]:
    """Version, shard per slot part, and parts per slot of the newest map in ``path``; version 0 if none."""
    try:
        stored = spark.read.schema(MAP_COLUMNS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}, {}
    version = stored.agg(F.max("map_version")).first()[0] or 0
    rows = stored.where(F.col("map_version") == version).collect()
    return version, {(r.virtual_slot, r.slot_part): r.shard for r in rows}, {r.virtual_slot: r.parts for r in rows}


def _lookup(values: dict[int, int], key: Column, default: int) -> Column:
    """The value of ``key`` in a small dictionary, as a literal."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.coalesce(F.create_map(*pairs)[key], F.lit(default)) if pairs else F.lit(default)


def shard_records(docs: DataFrame, shards: int = 8, slots: int = SLOTS, id_column: str = "doc_id",
                  text_column: str = "text", map_path: str | None = None) -> DataFrame:
    """Every row's shard, and its gapless place in it, with near-equal bytes per shard.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ("bytes"), shard, slot (the row's place in its shard, from 0), grown_shard
    (null under this law), virtual_slot, slot_part, map_version.  A null text
    has no bytes and the checksum of none.  Rows with a null or repeated id
    are placed like any other.  An empty table gives an empty result.

    ``map_path`` is the table of slot maps.  Its latest version is rebalanced
    for ``docs`` and ``shards`` and the result added as the next one, so few
    records change shards between calls with the same ``slots``.  One call at
    a time may use it.  Without a path, a first map is dealt and written to
    the session's shared folder.
    """
    spark = docs.sparkSession
    map_path = map_path or f"{new_run_dir(spark, 'slot_map')}/slot_map"
    version, slot_map, known_parts = latest_map(spark, map_path)
    text, row_id = F.coalesce(F.col(text_column), F.lit("")), F.col(id_column)
    rows = stage(docs.select(
        row_id.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.xxhash64(F.lit("part"), text).alias("text_key")), "sized_rows")
    by_slot = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    most_bytes, most_rows = (max(1, sum(r[k] for r in by_slot) * PART_SHARE) for k in ("bytes", "n"))
    # A divided slot stays so, or its records would hash anew.
    parts = {r.virtual_slot: max(known_parts.get(r.virtual_slot, 1), -int(-max(r.bytes / most_bytes, r.n / most_rows) // 1)) for r in by_slot}
    divided = {s: n for s, n in parts.items() if n > 1}
    # At most 2 / PART_SHARE slots become divided in one version, so these literals stay few.
    count = _lookup(divided, F.col("virtual_slot"), 1)
    # Fewer texts than shards can overfill a shard.
    total = F.sum("size").alias("bytes")
    overfull = {r.text_key: int(r.bytes / most_bytes) + 1 for r in
                rows.where(count > 1).groupBy("text_key").agg(total, F.count("*").alias("n"))
                .where((F.col("n") > 1) & (F.col("bytes") > sum(r.bytes for r in by_slot) / shards)).collect()}
    pieces = _lookup(overfull, F.col("text_key"), 0)
    rows = rows.withColumn("slot_part", F.when(pieces > 0, count + F.pmod(F.xxhash64("doc_id"), pieces))
                           .otherwise(F.pmod("text_key", count)).cast("int"))
    weighed = rows.groupBy("virtual_slot", "slot_part").agg(F.sum("size").alias("bytes")).collect()
    weights = {(r.virtual_slot, r.slot_part): r.bytes for r in weighed}
    if not version:
        version, slot_map = 1, first_map(weights, shards)
    # The map has few more rows than `slots`, the stretches shards * STRETCHES.
    edited = spark.createDataFrame(
        [(*part, divided.get(part[0], 1), shard, version + 1)
         for part, shard in rebalance(slot_map, weights, shards).items()], MAP_COLUMNS)
    edited.coalesce(1).write.mode("append").parquet(map_path)
    placed = (rows.join(F.broadcast(edited.drop("parts")), ["virtual_slot", "slot_part"])
              .withColumn("stretch", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(STRETCHES)).cast("int")))
    before, starts = [0] * shards, []
    for r in sorted(placed.groupBy("shard", "stretch").count().collect()):
        starts.append((r["shard"], r["stretch"], before[r["shard"]]))
        before[r["shard"]] += r["count"]
    starts = F.broadcast(spark.createDataFrame(starts, "shard int, stretch int, before long"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("doc_id", "text_crc32", "size"))
    return (placed.withColumn("place", place).join(starts, ["shard", "stretch"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "slot_part", "map_version"))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of eight shards of near-equal bytes."""
    return shard_records(read_documents(spark, tables_dir))
