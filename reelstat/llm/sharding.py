"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At each level every child of the current node draws a number from a hash of the
document's id and the child's path, scaled by the child's weight, and the smallest
draw wins (an exponential race, so a child wins in proportion to its weight).
Only the weights beside a changed subtree matter: a child whose weight grows wins
rows from its siblings, and no row moves between two siblings that stay the same.
Nothing depends on other documents, so placement needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import materialize

# A tree is {name: weight} at its last level and {name: tree} above it. The leaf
# names are shard numbers.
Tree = dict

# Blocks per shard in which slots are numbered in parallel.
SLOT_BLOCKS = 256


def cluster_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Tree:
    """A balanced tree whose shards are numbered from 0 and weigh 1."""
    numbers = iter(range(regions * racks * shards))
    return {f"region{r}": {f"rack{k}": {next(numbers): 1.0 for _ in range(shards)} for k in range(racks)}
            for r in range(regions)}


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own, so that it is the only
    subtree whose weight changes and rows move into it alone."""
    return {**tree, f"region-of-{shard}": {"rack0": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def tree_shard(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard number that ``tree`` gives to ``key``. All null keys share a shard."""
    children = [(f"{path}/{name}", name, child) for name, child in tree.items() if _weight(child) > 0]
    if not children:
        raise ValueError("the tree has no shard with a weight above 0")

    def below(child_path, name, child) -> Column:
        return tree_shard(key, child, child_path) if isinstance(child, dict) else F.lit(int(name))

    if len(children) == 1:
        return below(*children[0])
    draws = []
    for i, (child_path, _, child) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child_path)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        draws.append(F.struct((-F.log(uniform) / _weight(child)).alias("draw"), F.lit(i).alias("child")))
    winner = F.least(*draws)["child"]
    choice = F.when(winner == 0, below(*children[0]))
    for i, child in enumerate(children[1:], 1):
        choice = choice.when(winner == i, below(*child))
    return choice


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard``, one row per row of ``docs``.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its unsigned
    checksum (null texts count as empty). ``slot`` numbers a shard's rows from 0
    without gaps: in ``SLOT_BLOCKS`` blocks by a hash of the id, within a block by id, size and checksum.
    ``grown_shard`` is the shard under the tree ``grown``, null without one.
    Repeated ids land on the same shard.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        tree_shard(F.col("doc_id"), tree).cast("int").alias("shard"),
        (tree_shard(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BLOCKS)).cast("int").alias("block")), "placed_documents")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot")))
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    return (placed.withColumn("nth", F.row_number().over(in_block))
            .join(F.broadcast(blocks), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("nth") - 1).cast("long").alias("slot"), "grown_shard"))
