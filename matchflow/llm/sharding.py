"""Byte-balanced shards by Karmarkar-Karp differencing over groups of equal texts.

Differencing keeps partial partitions (one sum per shard) and repeatedly
combines the two with the largest spread, the largest sum of one meeting the
smallest of the other.  It runs in buckets of bounded size; each bucket's
result is again a partial partition, and these are combined the same way,
level by level, until one is left.
"""

from __future__ import annotations

import heapq
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.tables import running_base, text_rows, written

#: Partial partitions that one task combines.
BUCKET_GROUPS = 50_000
NUMBERED_ROWS = 10_000


def difference(parts: list[list[int]]) -> list[list[int]]:
    """For every partial partition, the shard that each of its slots ends up in.

    Ties are broken by position, so equal input gives equal output.
    """
    if not parts:
        return []
    width = len(parts[0])
    merged: list[tuple[int, int, list[int]]] = []
    first: list[list[int]] = []
    heap = []
    for i, sums in enumerate(parts):
        order = sorted(range(width), key=sums.__getitem__, reverse=True)
        first.append(order)
        top = [sums[j] for j in order]
        heap.append((top[-1] - top[0], i, top))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        both = [p + q for p, q in zip(x, reversed(y), strict=True)]
        order = sorted(range(width), key=both.__getitem__, reverse=True)
        top = [both[j] for j in order]
        heapq.heappush(heap, (top[-1] - top[0], len(parts) + len(merged), top))
        merged.append((a, b, order))
    place: dict[int, list[int]] = {len(parts) + len(merged) - 1: list(range(width))}
    for k in range(len(merged) - 1, -1, -1):
        a, b, order = merged[k]
        own = place.pop(len(parts) + k)
        left, right = [0] * width, [0] * width
        for shard, j in zip(own, order, strict=True):
            left[j] = right[width - 1 - j] = shard
        place[a], place[b] = left, right
    out = []
    for i, order in enumerate(first):
        slots = [0] * width
        for shard, j in zip(place[i], order, strict=True):
            slots[j] = shard
        out.append(slots)
    return out


def _combine(nodes: DataFrame) -> DataFrame:
    """(bucket, node, sums) to (node, slots): differencing within each bucket."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        slots = difference(table.column("sums").to_pylist())
        return pa.table({"node": table.column("node"), "slots": pa.array(slots, pa.list_(pa.int32()))})

    return nodes.groupBy("bucket").applyInArrow(run, "node long, slots array<int>")


def assign_groups(groups: DataFrame, shards: int, bucket_groups: int = BUCKET_GROUPS) -> DataFrame:
    """(node, weight) with distinct nodes to (node, shard).

    Groups larger than a hundredth of a shard's share, at most 100 for each
    shard, meet in the first bucket, whose small groups even them out.
    """
    alone = F.array(F.col("weight"), *[F.lit(0).cast("long")] * (shards - 1))
    count, total = groups.agg(F.count("*"), F.sum("weight")).first()
    buckets = max(1, ceil(count / bucket_groups))
    large = F.col("weight") * (100 * shards) > F.lit(total or 0)
    level = groups.select(F.when(large, 0).otherwise(F.pmod(F.xxhash64("node"), F.lit(buckets))).alias("bucket"), "node", "weight", alone.alias("sums"))
    slots = written(_combine(level), "shard-groups")
    placed = level.select("bucket", "node", "weight").join(slots.select("node", F.col("slots")[0].alias("shard")), "node")
    while buckets > 1:
        # One partial partition per bucket of the level before.
        sums = placed.groupBy("bucket").agg(
            *[F.sum(F.when(F.col("shard") == s, F.col("weight")).otherwise(0)).alias(f"s{s}") for s in range(shards)]
        )
        above = max(1, ceil(buckets / bucket_groups))
        nodes = sums.select(
            F.pmod(F.xxhash64("bucket"), F.lit(above)).alias("bucket"), F.col("bucket").alias("node"), F.array(*[f"s{s}" for s in range(shards)]).alias("sums")
        )
        moved = written(_combine(nodes).join(nodes.select("node", F.col("bucket").alias("above")), "node"), "shard-buckets")
        placed = placed.join(moved.withColumnRenamed("node", "bucket"), "bucket").select(
            F.col("above").alias("bucket"), "node", "weight", F.element_at("slots", F.col("shard") + 1).alias("shard")
        )
        buckets = above
    return placed.select("node", "shard")


def balanced_shards(docs: DataFrame, shards: int = 16, bucket_groups: int = BUCKET_GROUPS) -> DataFrame:
    """Every document with its shard, such that the shards' bytes are nearly equal.

    A document's size is its UTF-8 length plus one; a null text has no bytes.
    Documents of equal text stay in one shard, unless together they are larger
    than a whole shard's share: such a group is dealt out in parts of about
    that share or less.  ``slot`` numbers each shard's rows from 0.  Rows with
    null or repeated ids are placed like any others; an empty table gives none.
    """
    rows = text_rows(docs)
    text = F.coalesce("text", F.lit(""))
    rows = written(
        rows.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")),
        "shard-rows",
    )
    total = rows.agg(F.sum("size"), F.count("*")).first()
    share = max(1, (total[0] or 0) // shards)
    same = ["hash", "text_crc32", "size"]
    weights = rows.groupBy(*same).agg(F.sum("size").alias("weight"))
    large = weights.where(F.col("weight") > share).select(*same, (2 * F.ceil(F.col("weight") / share)).alias("parts"))
    # At most one group for each share's worth of bytes is that large: fewer than the shards.
    parted = rows.join(F.broadcast(large), same, "left").withColumn(
        "node", F.when(F.col("parts").isNull(), F.xxhash64(*same)).otherwise(F.xxhash64(*same, F.pmod(F.xxhash64("doc_id"), "parts")))
    )
    placed = assign_groups(parted.groupBy("node").agg(F.sum("size").alias("weight")), shards, bucket_groups)
    chunks = max(1, total[1] // NUMBERED_ROWS)
    out = written(
        parted.join(placed, "node").select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(chunks)).alias("chunk")),
        "shard-placed",
    )
    bases = running_base(out.groupBy("shard", "chunk").agg(F.count("*").alias("n")), "chunk", "n", ["shard"])
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    return (
        out.withColumn("number", number)
        .join(bases, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("base") + F.col("number")).alias("slot"))
    )
