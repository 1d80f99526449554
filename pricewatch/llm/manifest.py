"""A Merkle manifest: one root digest for a dataset, and for each row the proof that it belongs.

Rows are the leaves of one tree per group (say, language), in id order; the groups' roots are
the leaves of a last tree. Each tree is cut into superblocks of consecutive nodes:

1. Going up, each superblock reduces to one node, and these nodes form the next, much smaller
   table, until every tree has one node.
2. Going down, the nodes outside a superblock that its proofs need come from the table above.
   They are cogrouped with the superblock's own nodes, and one task reduces the block again,
   joins the proofs and folds what each row claims to be up to the root.

No task holds more than a superblock, and only digests are shuffled.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.running import running_total
from pricewatch.session import materialize

#: Tree levels that one superblock spans: it holds 2 ** LEVELS nodes.
LEVELS = 12

_NODE = "tree string, place long, size long, digest string, below string, block long"
_PROOF = "tree string, block long, path string, siblings array<string>, subroot string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row's values: each its UTF-8 length, a colon and the value, or - for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def reduce_block(nodes: list[str], size: int, most: int) -> tuple[list[list[str]], int]:
    """The levels of one superblock, ``most`` above its nodes, of a tree with ``size`` nodes in all.

    Pairs become their digest; a last node without partner becomes its own digest. A tree
    that is down to one node is finished.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        last = levels[-1]
        levels.append([digest(*last[i:i + 2]) for i in range(0, len(last), 2)])
        size = (size + 1) // 2
    return levels, size


def proof(levels: list[list[str]], place: int) -> tuple[str, list[str]]:
    """Per level, where the sibling of a node's ancestor stands (<, > or - for none), and the siblings."""
    path, siblings = "", []
    for level in levels[:-1]:
        other = place ^ 1
        if other < len(level):
            siblings.append(level[other])
        path += "-" if other >= len(level) else "<" if other < place else ">"
        place //= 2
    return path, siblings


def fold(leaf: str, path: str, siblings: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    others = iter(siblings)
    for side in path:
        leaf = digest(leaf) if side == "-" else digest(next(others), leaf) if side == "<" else digest(leaf, next(others))
    return leaf


def _up(levels: int):
    def up(rows: pd.DataFrame) -> pd.DataFrame:
        """One superblock as a node of the next table."""
        rows = rows.sort_values("place")
        tree, place, size = rows.iloc[0][["tree", "place", "size"]]
        reduced, size = reduce_block(rows["digest"].tolist(), int(size), levels)
        return pd.DataFrame([{"tree": tree, "place": place >> levels, "size": size, "digest": reduced[-1][0],
                              "below": tree, "block": place >> levels}])
    return up


def _joined(rows: pd.DataFrame, outer: pd.Series, levels: int) -> tuple[list[str], list[list[str]]]:
    """The whole proofs of a superblock's rows: their own part, then the block's."""
    reduced, _ = reduce_block(rows["digest"].tolist(), int(rows["size"].iloc[0]), levels)
    own = [proof(reduced, place) for place in range(len(rows))]
    return [path + outer["path"] for path, _ in own], [[*siblings, *outer["siblings"]] for _, siblings in own]


def _down(levels: int):
    def down(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        """Proofs of nodes that are superblocks of the table below."""
        rows, above = rows.sort_values("place"), outer.iloc[0]
        paths, siblings = _joined(rows, above, levels)
        subroots = [above["subroot"] if below == tree else node  # the last tree's leaves are the groups' roots
                    for tree, below, node in zip(rows["tree"], rows["below"], rows["digest"])]
        return pd.DataFrame({"tree": rows["below"].tolist(), "block": rows["block"].tolist(), "path": paths,
                             "siblings": siblings, "subroot": subroots, "root": above["root"]})
    return down


def _rows(levels: int):
    def rows_of(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        """The manifest's rows of one superblock of leaves."""
        rows, above = rows.sort_values("place"), outer.iloc[0]
        paths, siblings = _joined(rows, above, levels)
        folded = [fold(*claim) for claim in zip(rows["claim"], paths, siblings)]
        return pd.DataFrame({"id": rows["id"].tolist(), "leaf": rows["digest"].tolist(), "subroot": above["subroot"],
                             "root": above["root"], "path": paths, "siblings": siblings, "folded_root": folded})
    return rows_of


def _by_block(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("place", levels).alias("superblock"))


def _tables(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their superblocks as nodes, and so on until every tree has one node."""
    tables = [nodes]
    while tables[-1].where("size > 1").limit(1).count():
        tables.append(materialize(_by_block(tables[-1], levels).applyInPandas(_up(levels), _NODE), "merkle-nodes"))
    return tables


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` within the tree and the tree's ``size``."""
    numbered = running_total(nodes.withColumn("one", F.lit(1).cast("long")), ["tree", *order], "one", "before")
    trees = materialize(numbered.groupBy("tree").agg(F.min("before").alias("first"), F.count("*").alias("size")),
                        "merkle-trees")
    return numbered.join(trees, "tree").withColumn("place", F.col("before") - F.col("first"))


def dataset_manifest(docs: DataFrame, columns: list[str], tree_column: str = "lang", id_column: str = "doc_id",
                     claim_column: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Prove for each row that it belongs to the dataset with one root digest.

    A leaf is the ``row_digest`` of ``columns``. Returns one row per input row: the id,
    ``leaf``, ``subroot`` (of the row's tree), ``root``, its proof as ``path`` and ``siblings``
    (see ``fold``), ``folded_root`` (the root that follows from the proof and the digest in
    ``claim_column``, by default the leaf itself) and ``verified`` (whether that is the root).
    Other input columns are not returned, so none can clash. Null values have a digest of their
    own; a null group is a tree of its own and comes first; null ids come first in their tree;
    rows that repeat an id follow each other by digest, and equal rows each have a proof; a text
    of any length is hashed where it is read; an empty table gives an empty manifest.
    """
    leaf = row_digest([F.col(c) for c in columns])
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    claim = F.col(claim_column) if claim_column else leaf
    leaves = materialize(docs.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf.alias("digest"),
                                     claim.alias("claim")), "merkle-leaves")
    # Ids travel as text, because pandas has no whole numbers beside nulls.
    tables = _tables(materialize(_placed(leaves, ["id", "digest"]).select(
        "tree", "place", "size", "digest", F.col("id").cast("string").alias("id"), "claim"), "merkle-nodes"), levels)

    # The groups' roots are the leaves of the last tree; no group has its name.
    none = F.lit(0).cast("long")
    subroots = tables[-1].select(F.lit("root").alias("tree"), "digest", F.col("tree").alias("below"), none.alias("block"))
    top = _tables(materialize(_placed(subroots, ["below"]).select("tree", "place", "size", "digest", "below", "block"),
                              "merkle-nodes"), levels)
    outer = top[-1].select("tree", none.alias("block"), F.lit("").alias("path"),
                           F.array().cast("array<string>").alias("siblings"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in [*(top[:-1] or top)[::-1], *tables[1:-1][::-1]]:
        outer = materialize(_by_block(nodes, levels).cogroup(outer.groupBy("tree", "block"))
                            .applyInPandas(_down(levels), _PROOF), "merkle-proofs")
    found = _by_block(tables[0], levels).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        _rows(levels), "id string, leaf string, subroot string, root string, path string, siblings array<string>, "
                       "folded_root string")
    return found.select(F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "leaf", "subroot", "root",
                        "path", "siblings", "folded_root", F.expr("folded_root <=> root").alias("verified"))
