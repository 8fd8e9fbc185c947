"""A hash tree over a dataset, with a version of its own for every changed row.

Rows are leaves, in order within their group; every eight neighbours are hashed
into a parent, until one node stands for the group, and the groups' nodes are
hashed together in the same way.  A version for a changed leaf shares all nodes
that the change does not touch: only the ancestors of the leaf are copied.

The tree is cut into aligned blocks of 8^4 leaves.  A task builds one block, the
blocks' top nodes are the leaves of the next tier, and so on.  On the way back
each block gets the siblings above it once, so a version continues beyond its
block without another shuffle, and no task or row ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.labelled import id_remainder
from rivulet.llm.lineage import saved
from rivulet.session import ship_package

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT**BLOCK_LEVELS

_NODE = "key string, place long, size long, id string, digest string"
_ABOVE = "key string, place long, id string, digest string, subroot string, root string, path array<string>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's length in bytes,
    a colon and the value, so that no two rows are written alike."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of one block, level by level.  It ends below the top of the
    block if the whole tier, which has ``size`` nodes, comes down to one there."""
    levels = [digests]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        last = levels[-1]
        levels.append([_joined(last[i : i + FAN_OUT]) for i in range(0, len(last), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands left and right of a node and of its ancestors in the block."""
    path = []
    for level in levels[:-1]:
        first = at - at % FAN_OUT
        path += ["".join(level[first:at]), "".join(level[at + 1 : first + FAN_OUT])]
        at //= FAN_OUT
    return path


def _copied(digest: str, path: list[str]) -> list[str]:
    """New digests of the ancestors of a changed node, up to the root."""
    nodes = [digest]
    for left, right in zip(path[::2], path[1::2]):
        nodes.append(_joined([left, nodes[-1], right]))
    return nodes[1:]


def _in_order(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("place")
    return block, _levels(block["digest"].to_pylist(), block["size"][0].as_py())


def _top(block: pa.Table) -> pa.Table:
    block, levels = _in_order(block)
    place, size = block["place"][0].as_py() // BLOCK, -(-block["size"][0].as_py() // BLOCK)
    return pa.table({"key": block["key"][:1], "place": [place], "size": [size], "id": pa.nulls(1, pa.string()), "digest": levels[-1]})


def _handed_down(block: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings above each node of a block, out of those above the block."""
    block, levels = _in_order(block)
    rest = above["path"][0].as_py()
    paths = [_siblings(levels, at) + rest for at in range(len(block))]
    own = {name: block[name] for name in ("key", "place", "id", "digest")}
    shared = {name: pa.repeat(above[name][0], len(block)) for name in ("subroot", "root")}
    return pa.table({**own, **shared, "path": pa.array(paths, pa.list_(pa.string()))})


def _versions(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and version of each leaf.  Unchanged leaves copy nothing."""
    block, levels = _in_order(block)
    rest, root = above["path"][0].as_py(), above["root"][0].as_py()
    proofs, copies, roots = [], [], []
    for at, (leaf, changed) in enumerate(zip(levels[0], block["changed"].to_pylist())):
        path = _siblings(levels, at) + rest
        proofs.append(_joined(path))
        copies.append(None if changed is None else _copied(changed, path))
        folded = _copied(leaf, path) if changed is None else copies[-1]
        roots.append(folded[-1] if folded else changed or leaf)
    return pa.table({
        "key": block["key"], "id": block["id"], "leaf": block["digest"],
        "subroot": pa.repeat(above["subroot"][0], len(block)), "root": pa.repeat(pa.scalar(root), len(block)),
        "proof_sha256": proofs, "folded_root": roots, "copied": pa.array(copies, pa.list_(pa.string())),
    })


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``place`` among those of its key, in the order of id and
    digest, and their number ``size``.  Leaves are sorted in ranges; only the
    number of leaves in each range is summed up across them."""
    ranges = saved(leaves.repartitionByRange("key", "id", "digest").withColumn("part", F.spark_partition_id()))
    counts = ranges.groupBy("key", "part").agg(F.count("*").alias("own"))
    up_to = Window.partitionBy("key").orderBy("part")
    counts = counts.select(
        "key", "part", (F.sum("own").over(up_to) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy("key")).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy("key", "part").orderBy("id", "digest"))
    placed = ranges.withColumn("within", within).join(counts, ["key", "part"])
    return placed.withColumn("place", F.col("before") + F.col("within") - 1).drop("part", "before", "within")


def _blocks(nodes: DataFrame, width: int = BLOCK):
    return nodes.groupBy("key", F.floor(F.col("place") / width).alias("block"))


def _below(nodes: DataFrame, above: DataFrame, build: Callable, schema: str) -> DataFrame:
    """Gives each block of ``nodes`` the one row of what stands above it."""
    return _blocks(nodes).cogroup(_blocks(above, 1)).applyInArrow(build, schema)


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The placed leaves, the top nodes of their blocks, of those nodes' blocks
    and so on; the last tier has one node for each key."""
    tiers = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while len(tiers) == 1 or largest > 1:
        tiers.append(saved(_blocks(tiers[-1]).applyInArrow(_top, _NODE)))
        largest = -(-largest // BLOCK)
    return tiers


def _above_leaves(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """What stands above each block of leaves; ``above``: above each key's top."""
    for nodes in tiers[-2:0:-1]:
        above = _below(nodes, above, _handed_down, _ABOVE)
    return above


def version_tree(leaves: DataFrame) -> DataFrame:
    """Builds the tree over ``leaves`` and a version for each changed one.

    ``leaves`` has the columns key (string, the group), id, digest, and changed
    (the digest after a change, null where nothing changed).  Returned for every
    leaf: key, id, leaf, its group's ``subroot``, the ``root``, ``proof_sha256``
    (hash of all siblings up to the root), ``folded_root`` (the root of its
    version) and ``copied`` (the new nodes that its version adds, from the
    leaf's parent up; null if unchanged).

    Rows with a null key are a group of their own, before all others; null ids
    come first.  Repeated leaves each have their place.  Without leaves there
    are no rows.
    """
    ship_package(leaves.sparkSession)
    # a first character keeps null apart from every text, and before it
    key = F.coalesce(F.concat(F.lit("+"), "key"), F.lit(" ")).alias("key")
    groups = _tiers(_placed(leaves.select(key, "id", "digest", "changed")))
    subroots = groups[-1].select(F.lit("").alias("key"), F.col("key").alias("id"), "digest")
    whole = _tiers(_placed(subroots))
    nothing = F.array().cast("array<string>").alias("path")
    top = whole[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), nothing)
    above = _below(whole[0], _above_leaves(whole, top), _handed_down, _ABOVE)
    above = above.select(F.col("id").alias("key"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "path")
    made = (
        f"key string, id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, copied array<string>"
    )
    versions = _below(groups[0], _above_leaves(groups, above), _versions, made)
    return versions.withColumn("key", F.when(F.col("key") != " ", F.expr("substr(key, 2)")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by language.  Each document whose id has a
    CRC-32 divisible by three gets a version in which its A-Z are lower case;
    ``verified`` says whether that left the root as it was."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select(
        F.col("lang").alias("key"),
        F.col("doc_id").alias("id"),
        row_digest([*map(F.col, before), F.col("text")]).alias("digest"),
        F.when(id_remainder("doc_id", 3) == 0, row_digest([*map(F.col, before), lowered])).alias("changed"),
    )
    return version_tree(leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
