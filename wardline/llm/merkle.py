"""A Merkle tree over a table of documents: one root, and for every row a proof that it is unchanged.

The tree is worked out by time-forward processing.  Nodes are labelled so that a
parent comes after its children; a node sends its digest to its parent's label,
and a queue ordered by label hands every parent the digests of its run when its
turn comes.  A sweep over the labels in reverse then hands every node what
stands beside the path from it to the root.

The tree is cut into blocks of three levels.  Inside a block the queue is a heap;
between blocks Spark's shuffle is the queue, with a block of up to 512 nodes as
one message.  No task sees more than a block, however many rows a language has,
and each round of blocks leaves a 512th of the nodes.
"""

from __future__ import annotations

import heapq
import string
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.tables import documents
from wardline.session import reliable_checkpoint

#: Children of a node, and levels that one task works out together.
FAN_OUT, LEVELS = 8, 3
BLOCK = FAN_OUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Runs of one tree in one partition that are broadcast at most.
BROADCAST_RUNS = 100_000

NODES = "tree string, at long, total long, digest string"
PAIRS = "array<struct<left:string,right:string>>"
ABOVE = f"tree string, block long, above {PAIRS}, subroot string, root string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    """The SHA-256 of a text as lowercase hex."""
    return sha256(text.encode()).hexdigest()


def row_digest(columns: dict[str, Column]) -> Column:
    """The digest of a row's fields: each ``-`` if null, else its length in bytes, a colon and its value."""
    texts = [columns[name].cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parents(leaves: int, whole: bool) -> list[int]:
    """The parent's label of each node but the last: leaves come first, then level by level.

    A whole tree ends with one node; a block of a larger tree always has all its levels.
    """
    labels, first, size, level = [], 0, leaves, 0
    while size > 1 if whole else level < LEVELS:
        labels += [first + size + place // FAN_OUT for place in range(size)]
        first, size, level = first + size, -(-size // FAN_OUT), level + 1
    return labels


def rise(leaves: list[str], parent: list[int]) -> list[str]:
    """The digests of all nodes by label; a node's digest waits in the queue until its parent's turn."""
    queue, nodes = [], []
    for label in range(len(parent) + 1):
        run = []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        nodes.append(digest("".join(run)) if run else leaves[label])
        if label < len(parent):
            heapq.heappush(queue, (parent[label], label, nodes[label]))
    return nodes


def fall(nodes: list[str], parent: list[int], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For all nodes by label: the digests left and right of each node on the path to the root."""
    paths = [above] * len(nodes)
    end = len(parent)
    while end:
        start = end - 1
        while start and parent[start - 1] == parent[end - 1]:
            start -= 1
        for label in range(start, end):
            beside = ("".join(nodes[start:label]), "".join(nodes[label + 1 : end]))
            paths[label] = [beside, *paths[parent[label]]]
        end = start
    return paths


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at`` and ``total``: a row's place in its ``tree``, from 0 in the given order, and the tree's rows.

    Rows are dealt out by range, so a tree may lie in any number of partitions;
    only the sizes of its runs meet in one place.
    """
    ranged = reliable_checkpoint(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    located = ranged.select("*", F.spark_partition_id().alias("_part"), inside.alias("_inside"))
    runs = located.groupBy("tree", "_part").agg(F.min("_inside").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = reliable_checkpoint(runs.select(
        "tree", "_part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("size").over(tree).alias("total")))
    if shifts.count() <= BROADCAST_RUNS:
        shifts = F.broadcast(shifts)
    return located.join(shifts, ["tree", "_part"]).withColumn("at", F.col("_inside") + F.col("_shift")).drop("_part", "_inside", "_shift")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time, since each holds many nodes."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield from batch.slice(at, 1).to_pylist()


def _risen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of every block."""
    schema = pa.schema({"tree": pa.string(), "at": pa.int64(), "total": pa.int64(), "digest": pa.string()})
    for row in _rows(batches):
        leaves = [node["digest"] for node in row["nodes"]]
        top = rise(leaves, parents(len(leaves), row["total"] <= BLOCK))[-1]
        node = {"tree": row["tree"], "at": row["block"], "total": -(-row["total"] // BLOCK), "digest": top}
        yield pa.RecordBatch.from_pylist([node], schema)


def climb(leaves: DataFrame, members: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The stored blocks of every round, and the top node of every tree."""
    rounds, nodes, most = [], leaves, leaves.agg(F.max("total")).first()[0] or 1
    while most > 1 or not rounds:
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(
            F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("at", "digest", *members))).alias("nodes"))
        rounds.append(reliable_checkpoint(blocks))
        nodes, most, members = rounds[-1].mapInArrow(_risen, NODES), -(-most // BLOCK), []
    return rounds, nodes


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list]]:
    for row in _rows(batches):
        leaves = [node["digest"] for node in row["nodes"]]
        parent = parents(len(leaves), row["total"] <= BLOCK)
        above = [(beside["left"], beside["right"]) for beside in row["above"]]
        yield row, fall(rise(leaves, parent), parent, above)


def _fallen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path above every node of a block.

    The node is the top of a block of the round below, or of the whole tree that it names.
    """
    pairs = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
    schema = pa.schema({"tree": pa.string(), "block": pa.int64(), "above": pairs, "subroot": pa.string(), "root": pa.string()})
    for row, paths in _paths(batches):
        rows = []
        for node, path in zip(row["nodes"], paths):
            place = ((node["name"], 0, node["digest"]) if "name" in node else (row["tree"], node["at"], row["subroot"]))
            above = [{"left": left, "right": right} for left, right in path]
            rows.append(dict(zip(schema.names, (place[0], place[1], above, place[2], row["root"]))))
        yield pa.RecordBatch.from_pylist(rows, schema)


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with the path above each; ``tops`` has that of every tree."""
    above = tops
    for blocks in reversed(rounds[1:]):
        above = blocks.join(above, ["tree", "block"]).mapInArrow(_fallen, ABOVE)
    return rounds[0].join(above, ["tree", "block"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row's proof, and the root that follows from it and the row as it is now."""
    names = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
    schema = pa.schema({name: pa.int64() if name == "doc_id" else pa.string() for name in names})
    for row, paths in _paths(batches):
        rows = []
        for node, path in zip(row["nodes"], paths):
            folded = node["now"]
            for left, right in path:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in path))
            rows.append(dict(zip(names, (node["doc_id"], node["digest"], row["subroot"], row["root"], proof, folded))))
        yield pa.RecordBatch.from_pylist(rows, schema)


def manifest(docs: DataFrame, now: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    Rows of one language are the leaves of one tree, ordered by doc_id, and the
    languages' trees hang under one root; nulls come first in both orders.
    ``proof_sha256`` is the digest of all digests beside the path from the row to
    the root.  ``folded_root`` is the root that follows from these and the row as
    it is now: ``now`` names the fields that may have changed and their present
    values.  ``verified`` tells whether it is the root.

    Null fields count as values of their own.  Rows that share an id are ordered
    by their digests, so equal rows may change places but not results.  An empty
    table has no root and gives no rows.  Columns besides the five fields play no part.
    """
    fields = {name: F.col(name) for name in FIELDS}
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    # Equal rows are told apart, or a row that repeats without end would stay in one range.
    rows = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(fields).alias("digest"),
                       row_digest(fields | (now or {})).alias("now"), F.monotonically_increasing_id().alias("row"))
    rounds, subroots = climb(placed(rows, ["doc_id", "digest", "row"]), ["doc_id", "now"])
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper, root = climb(placed(named, ["name"]), ["name"])
    start = root.select("tree", F.lit(0).cast("long").alias("block"), F.expr(f"cast(array() as {PAIRS})").alias("above"),
                        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = descend(upper, start).mapInArrow(_fallen, ABOVE)
    proofs = descend(rounds, tops).mapInArrow(_proofs, PROOFS)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the whole ``documents`` table, checked against a copy with changed texts.

    In the copy, every third text by the checksum of its id has lost its capitals.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest(documents(spark, folder), {"text": F.when(changed, small).otherwise(F.col("text"))})
