"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Equal texts form a group that one shard must hold. Groups above a size limit are packed one by one;
the many smaller ones are first bundled by hash, so the number of items to pack has a fixed bound
whatever the corpus size. Items, sorted by size, enter the bin with the tightest remaining
capacity, found in a balanced tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.texts import stored

BUNDLES_PER_SHARD = 512
CELL_ROWS = 50_000   # rows numbered by one task


@dataclass
class Node:
    """A bin in an AVL tree ordered by (remaining capacity, bin number)."""

    key: tuple[int, int]
    left: Node | None = None
    right: Node | None = None
    height: int = 1


def _height(node: Node | None) -> int:
    return node.height if node else 0


def _balanced(node: Node) -> Node:
    def lift(low: Node, high: Node, side: str, other: str) -> Node:
        setattr(low, side, getattr(high, other))
        setattr(high, other, low)
        for x in (low, high):
            x.height = 1 + max(_height(x.left), _height(x.right))
        return high

    for side, other in (("left", "right"), ("right", "left")):
        tall = getattr(node, side)
        if _height(tall) > _height(getattr(node, other)) + 1:
            if _height(getattr(tall, other)) > _height(getattr(tall, side)):
                setattr(node, side, lift(tall, getattr(tall, other), other, side))
            return lift(node, getattr(node, side), side, other)
    node.height = 1 + max(_height(node.left), _height(node.right))
    return node


def insert(node: Node | None, key: tuple[int, int]) -> Node:
    if node is None:
        return Node(key)
    if key < node.key:
        node.left = insert(node.left, key)
    else:
        node.right = insert(node.right, key)
    return _balanced(node)


def remove(node: Node, key: tuple[int, int]) -> Node | None:
    if key < node.key:
        node.left = remove(node.left, key)
    elif key > node.key:
        node.right = remove(node.right, key)
    elif node.left is None or node.right is None:
        return node.left or node.right
    else:
        following = node.right
        while following.left:
            following = following.left
        node.right = remove(node.right, following.key)
        node.key = following.key
    return _balanced(node)


def tightest(node: Node | None, size: int) -> tuple[int, int] | None:
    """The bin with the least remaining capacity of ``size`` or more."""
    found = None
    while node:
        if node.key[0] >= size:
            found, node = node.key, node.left
        else:
            node = node.right
    return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Pack ``sizes`` into bins of ``capacity``; return each item's bin and the number of bins.

    A bin is opened only when no open one has room. An item over the capacity gets its own bin.
    """
    bins, count, tree = [0] * len(sizes), 0, None
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tightest(tree, sizes[item])
        if found:
            tree = remove(tree, found)
            room, chosen = found
        else:
            room, chosen, count = max(capacity, sizes[item]), count, count + 1
        bins[item] = chosen
        tree = insert(tree, (room - sizes[item], chosen))
    return bins, count


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins with sizes as near equal as best fit gives.

    Items larger than an even share get shards of their own; for the rest the least capacity that
    needs no more than the remaining shards is found by bisection.
    """
    bins = [0] * len(sizes)
    rest = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    first, total = 0, sum(sizes)
    while rest and shards - first > 1 and sizes[rest[0]] * (shards - first) > total:
        bins[rest[0]] = first
        first, total, rest = first + 1, total - sizes[rest[0]], rest[1:]
    left = [sizes[i] for i in rest]
    low, high = -(-total // (shards - first)), max(total, 1)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(left, middle)[1] <= shards - first:
            high = middle
        else:
            low = middle + 1
    for item, chosen in zip(rest, best_fit_decreasing(left, high)[0], strict=True):
        bins[item] = first + chosen
    return bins


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of near equal bytes.

    A row's size is the UTF-8 length of its text plus one; a NULL text counts as empty. Rows with
    equal texts share a shard. Returns doc_id, size, text_crc32, law (``bytes``), shard, slot
    (numbered from 0 without gaps in each shard) and grown_shard (NULL: this law gives no promise
    for another shard count). NULL and repeated doc_ids keep their rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "shard-rows")
    group = ("text_hash", "text_crc32", "size")
    bundles = shards * BUNDLES_PER_SHARD
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    limit = max(1, total // bundles)
    bundle = F.pmod("text_hash", F.lit(bundles)).cast("int")
    groups = stored(rows.groupBy(*group).agg(F.sum("size").alias("bytes")), "shard-groups")
    large = groups.filter(F.col("bytes") > limit).orderBy(*group).collect()   # fewer than `bundles`
    small = (groups.filter(F.col("bytes") <= limit).groupBy(bundle.alias("bundle"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("bundle").collect())
    chosen = pack_evenly([x["bytes"] for x in large + small], shards)
    of_large = spark.createDataFrame([(*(x[c] for c in group), s) for x, s in zip(large, chosen)],
                                     "text_hash long, text_crc32 long, size long, own_shard int")
    of_small = spark.createDataFrame([(x["bundle"], s) for x, s in zip(small, chosen[len(large):])],
                                     "bundle int, bundle_shard int")
    cells = 1 + count // (shards * CELL_ROWS)
    placed = stored(
        rows.join(F.broadcast(of_large), list(group), "left").withColumn("bundle", bundle)
        .join(F.broadcast(of_small), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"),
                F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).alias("cell")), "shard-placed")
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("nth", F.row_number().over(inside)).join(offsets, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("nth") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
