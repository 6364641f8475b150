"""Connected components of a link table, with a spanning forest for links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import Scratch


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links ``a``-``b`` to one link from each node to the least node it is connected with."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    apart = label != np.arange(len(nodes))
    return nodes[apart], nodes[label[apart]]


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node of its component.

    ``links`` has two columns of node ids; NULL ids and self-links are ignored. Alternates two
    rewrites that keep components intact and shorten paths: every larger neighbour of a node is tied
    to the node's least neighbour, then every smaller one. Each round is written to the shared
    folder, so a lost executor costs one round. Returns ``node`` and ``component``.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    scratch = Scratch(links.sparkSession)
    edges = scratch.store(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u != v").distinct())
        large = scratch.store(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*").filter("u != v").distinct()
        edges = scratch.store(small, "links")
        scratch.drop(keep=1)
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
