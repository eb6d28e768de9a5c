"""A Merkle manifest of a document table, and proofs that documents belong to it.

Every document is a leaf: a digest of its fields. The leaves of one language,
in the order of ``doc_id``, form a tree in which every two neighbours become
their digest; the languages' top digests form one more tree, whose top speaks
for the whole table.

Proofs are made for blocks of neighbouring leaves at a time, in the manner of
an octopus: a block lists the fewest nodes that its proofs need and that it
cannot derive, fetches them in one join, derives the nodes its leaves share,
and reads each leaf's proof off them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage, new_run_folder
from tillroll.sources.sinks import write_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels that one task derives at a time: a block holds at most 2 ** BLOCK_LEVELS neighbours.
BLOCK_LEVELS = 10
NODES = "tree string, level int, at long, digest string"

# A proof: for each level the digest to the left of the path, and the one to its right ("" if there is none).
Path = list[tuple[str, str]]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, some of them ``changed``.

    A field counts as its length in bytes, a colon and its value, or as ``-`` if it is null.
    """
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def tree_name(lang: Column) -> Column:
    """A name per language that is never null and sorts nulls first."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit("-"))


def parents(nodes: dict[int, str]) -> dict[int, str]:
    """The digests one level up of every pair in ``nodes``; a last node without a neighbour makes its own."""
    return {at // 2: digest(nodes[at & ~1], nodes.get(at | 1, "")) for at in nodes if at & ~1 in nodes}


def missing_nodes(known: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest (level, place) that lead from the leaves ``known`` to the top of a tree of ``size`` leaves."""
    known, level, missing = set(known), 0, []
    while size > 1:
        missing += [(level, at ^ 1) for at in sorted(known) if at ^ 1 not in known and at ^ 1 < size]
        known, level, size = {at // 2 for at in known}, level + 1, -(-size // 2)
    return missing


def proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> dict[int, Path]:
    """The path of every leaf to the top, from the leaves of a block and the nodes it has fetched."""
    paths: dict[int, Path] = {at: [] for at in leaves}
    nodes, level = dict(leaves), 0
    while size > 1:
        nodes |= {at: node for (of, at), node in fetched.items() if of == level}
        for leaf, path in paths.items():
            at = leaf >> level
            path.append((nodes[at - 1], "") if at % 2 else ("", nodes.get(at + 1, "")))
        nodes, level, size = parents(nodes), level + 1, -(-size // 2)
    return paths


def fold(leaf: str, path: Path) -> str:
    """The top of the tree that ``leaf`` and its proof lead to."""
    for left, right in path:
        leaf = digest(left, leaf, right)
    return leaf


@dataclass
class Manifest:
    """Where every document stands, all nodes above it, and the digest of the whole table.

    ``leaves`` has the given columns with ``tree`` and ``at``; ``nodes`` the
    digest at each ``tree``, ``level`` and ``at``. ``sizes``, ``tops`` and
    ``above`` hold one entry per language: its number of documents, its top
    digest, and the path from there to ``root``.
    """

    leaves: DataFrame
    nodes: DataFrame
    sizes: dict[str, int]
    tops: dict[str, str]
    above: dict[str, Path]
    root: str


def placed_leaves(leaves: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Number the leaves of each tree from 0 by ``doc_id``, then by digest; returns them and the trees' sizes.

    Leaves are dealt out in ranges, so a language of any size spreads over all tasks.
    """
    order = ["tree", "doc_id", "leaf"]
    leaves = cut_lineage(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    runs = cut_lineage(leaves.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first")))
    sizes = {r["tree"]: r["n"] for r in runs.groupBy("tree").agg(F.sum("n").alias("n")).collect()}
    # One row for each task's share of each tree, whatever the number of documents.
    shift = F.broadcast(runs.selectExpr(
        "tree", "part", "sum(n) over (partition by tree order by part) - n - first as shift"))
    return (leaves.withColumn("part", part).join(shift, ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift"), sizes)


def blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """One row per ``tree`` and ``block`` of neighbours, with arrays of ``at`` and ``columns`` in order."""
    row = F.array_sort(F.collect_list(F.struct("at", *columns)))
    return (nodes.groupBy("tree", F.shiftright("at", BLOCK_LEVELS).alias("block")).agg(row.alias("rows"))
            .select("tree", "block", *[F.col("rows")[c].alias(c) for c in ("at", *columns)]))


def levels_above(nodes: DataFrame, level: int, sizes: dict[str, int]) -> DataFrame:
    """The next ``BLOCK_LEVELS`` levels above the nodes of ``level``."""
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, places, digests in zip(batch["tree"], batch["at"], batch["digest"]):
                found = dict(zip(places.tolist(), digests))
                for up in range(level + 1, level + BLOCK_LEVELS + 1):
                    if sizes[tree] <= 1 << up - 1:
                        break
                    found = parents(found)
                    rows += [(tree, up, at, node) for at, node in found.items()]
            yield pd.DataFrame(rows, columns=["tree", "level", "at", "digest"])

    return blocks(nodes, "digest").select("tree", "at", "digest").mapInPandas(derive, NODES)


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (``tree``, ``doc_id``, ``leaf`` and any other columns).

    The nodes are written to the shared work folder. Languages are few, so
    their top digests meet on the driver.
    """
    spark = leaves.sparkSession
    leaves, sizes = placed_leaves(leaves)
    leaves = cut_lineage(leaves)
    folder, level = new_run_folder(spark, "manifest"), 0
    layer = leaves.select("tree", F.lit(0).alias("level"), "at", F.col("leaf").alias("digest"))
    nodes = layer = write_table(layer, f"{folder}/level-0")
    while max(sizes.values(), default=0) > 1 << level:
        layer = write_table(levels_above(layer.where(F.col("level") == level), level, sizes), f"{folder}/above-{level}")
        nodes, level = nodes.union(layer), level + BLOCK_LEVELS
    heights = spark.createDataFrame([(tree, (n - 1).bit_length()) for tree, n in sizes.items()], "tree string, level int")
    tops = {r["tree"]: r["digest"] for r in nodes.join(F.broadcast(heights), ["tree", "level"]).collect()}
    names = sorted(tops, key=str.encode)
    languages = dict(enumerate(tops[name] for name in names))
    above = proofs(languages, {}, len(names))
    root = fold(languages[0], above[0]) if names else digest()
    return Manifest(leaves, nodes, sizes, tops, {name: above[i] for i, name in enumerate(names)}, root)


def prove(manifest: Manifest, leaves: DataFrame, claimed: str = "leaf") -> DataFrame:
    """Proofs for some or all ``leaves`` of a manifest, and the root that each ``claimed`` digest leads to.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` (the
    neighbours' digests from the leaf upwards), ``folded_root`` and ``verified``.
    """
    sizes, tops, above, root = manifest.sizes, manifest.tops, manifest.above, manifest.root
    packed = cut_lineage(blocks(leaves.withColumn("claimed", F.col(claimed)), "doc_id", "leaf", "claimed"))

    @F.pandas_udf("array<struct<level: int, at: long>>")
    def needed(trees: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "at": at} for level, at in missing_nodes(known.tolist(), sizes[tree])]
                          for tree, known in zip(trees, places)])

    wanted = packed.select("tree", "block", F.explode(needed("tree", "at")).alias("node")).select("tree", "block", "node.*")
    fetched = (wanted.join(manifest.nodes, ["tree", "level", "at"]).groupBy("tree", "block")
               .agg(F.collect_list(F.struct("level", "at", "digest")).alias("fetched"))
               .select("tree", "block", *[F.col("fetched")[c].alias(f"fetched_{c}") for c in ("level", "at", "digest")]))

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                known = {} if row.fetched_at is None else {
                    (level, at): node for level, at, node in zip(row.fetched_level, row.fetched_at, row.fetched_digest)}
                paths = proofs(dict(zip(row.at.tolist(), row.leaf)), known, sizes[row.tree])
                paths = {at: path + above[row.tree] for at, path in paths.items()}
                folded = [fold(node, paths[at]) for at, node in zip(row.at.tolist(), row.claimed)]
                yield pd.DataFrame({
                    "doc_id": pd.array([None if i is None or i != i else int(i) for i in row.doc_id], "Int64"),
                    "leaf": row.leaf, "subroot": tops[row.tree], "root": root,
                    "proof": [[left or right for left, right in paths[at] if left or right] for at in row.at.tolist()],
                    "folded_root": folded, "verified": [top == root for top in folded]})

    return packed.join(fetched, ["tree", "block"], "left").mapInPandas(
        expand, "doc_id long, leaf string, subroot string, root string, proof array<string>, "
                "folded_root string, verified boolean")


def audit_tampering(docs: DataFrame) -> DataFrame:
    """Prove every document against the table's manifest after one more character was claimed for some.

    The claim concerns documents whose ``doc_id``, as text, has a CRC-32 that
    7 divides; it must fail for them and hold for all others. ``proof_sha256``
    digests a proof. A null ``n_chars`` cannot be raised, so such a claim
    holds. Null ids come first in their tree; rows that share an id are
    ordered by digest. An empty table gives no rows.
    """
    raised = F.col("n_chars").cast("decimal(20,0)") + 1
    claimed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, leaf_digest(n_chars=raised))
    leaves = docs.select("doc_id", tree_name(F.col("lang")).alias("tree"), leaf_digest().alias("leaf"),
                         F.coalesce(claimed, leaf_digest()).alias("claimed"))
    manifest = build_manifest(leaves)
    return (prove(manifest, manifest.leaves, "claimed")
            .withColumn("proof_sha256", F.sha2(F.array_join("proof", ""), 256))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"))
