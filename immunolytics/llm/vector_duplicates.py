"""Near-duplicate embeddings: neighbours in several random lexicographic orders are compared and joined into components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.llm.common import broadcast_if_small, read_table
from immunolytics.llm.components import connected_components
from immunolytics.llm.vectors import block_join, matrix, usable
from immunolytics.session import ship_package

# Random orders tried in a round, and how many places apart two vectors may stand in one of them to be compared in the first round.
PASSES, REACH = 24, 32
# Rounds go on until this share of the links of so many probe vectors lies within components.
RECALL, PROBES = 0.99, 1024
_BITS = 48


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, both of length 1."""
    return (a * b).sum(axis=1)


def _near(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of ``least`` or more; where rounding could decide, `_cosines` does."""
    products = a @ b.T
    near = products >= least
    rows, columns = np.nonzero(np.abs(products - least) < 1e-9)
    near[rows, columns] = _cosines(a[rows], b[columns]) >= least
    return near


def mean_direction(vectors: DataFrame) -> np.ndarray | float:
    """The mean of the vectors at length 1; 0 for an empty table."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = 0.0, 0
        for batch in batches:
            if len(batch):
                total, rows = total + _unit(batch["embedding"]).sum(axis=0), rows + len(batch)
        if rows:
            yield pd.DataFrame({"total": [total], "rows": [rows]})

    sums = vectors.select("embedding").mapInPandas(add, "total array<double>, rows long").collect()
    return np.sum([r.total for r in sums], axis=0) / sum(r.rows for r in sums) if sums else 0.0


def sorted_projection_links(vectors: DataFrame, least: float, centre: np.ndarray | float = 0.0, first: int = 0, passes: int = PASSES,
                            reach: int = REACH) -> DataFrame:
    """Pairs ``src``, ``dst`` with cosine ``least`` or more that stand within ``reach`` places in one of ``passes`` orders.

    In each pass a vector's key is a string of random hashes, the sides of
    random planes through ``centre`` that it lies on; close vectors tend to share
    the start of their keys and meet in the sorted order. Orders are numbered
    from ``first``; other numbers give other planes. Each task walks over a range of
    one order and keeps the last ``reach`` vectors. Of the partners that a
    vector has in reach, only those are reported that are not already joined
    through an earlier one, which leaves components the same.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit(batch["embedding"])
                for n in range(first, first + passes):
                    planes = np.random.default_rng(100 + n).normal(size=(unit.shape[1], _BITS))
                    yield pd.DataFrame({"pass": n, "key": ((unit - centre) @ planes > 0) @ (1 << np.arange(_BITS)[::-1]),
                                        "vec_id": batch["vec_id"], "embedding": batch["embedding"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            unit, ids, nth = _unit(batch["embedding"]), batch["vec_id"].to_numpy(), batch["pass"].to_numpy()
            if last is not None:
                unit, ids, nth = (np.concatenate(both) for both in zip(last, (unit, ids, nth)))
            label, found = np.arange(len(ids)), []
            for apart in range(1, min(reach, len(ids) - 1) + 1):
                near = np.flatnonzero((_cosines(unit[apart:], unit[:-apart]) >= least) & (nth[apart:] == nth[:-apart]))
                near = near[label[near] != label[near + apart]]
                found.append(np.stack([ids[near], ids[near + apart]], axis=1))
                # Vectors joined to a common earlier one carry its label.
                np.minimum.at(label, near + apart, label[near])
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pd.DataFrame(pairs, columns=["src", "dst"])
            last = unit[-reach:], ids[-reach:], nth[-reach:]

    ordered = (vectors.select("vec_id", "embedding").mapInPandas(keys, "pass int, key long, vec_id long, embedding array<float>")
               .repartitionByRange("pass", "key", "vec_id").sortWithinPartitions("pass", "key", "vec_id"))
    return ordered.mapInPandas(compare, "src long, dst long").distinct()


def probe_recall(placed: DataFrame, least: float) -> float:
    """Share of the links of ``PROBES`` vectors, compared with all rows, whose two ends have the same ``component``; 1 if there are none."""
    probes = placed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    if not len(probes):
        return 1.0
    unit, ids, components = _unit(probes["embedding"]), probes["vec_id"].to_numpy(), probes["component"].to_numpy()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = joined = 0
        for batch in batches:
            for start in range(0, len(batch), PROBES):
                block = batch.iloc[start:start + PROBES]
                near = _near(_unit(block["embedding"]), unit, least) & (block["vec_id"].to_numpy()[:, None] != ids)
                links += int(near.sum())
                joined += int((near & (block["component"].to_numpy()[:, None] == components)).sum())
        yield pd.DataFrame({"links": [links], "joined": [joined]})

    total = placed.mapInPandas(count, "links long, joined long").agg(F.sum("links").alias("links"), F.sum("joined").alias("joined")).first()
    return total.joined / total.links if total.links else 1.0


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Per row: ``vec_id``, ``n_links`` (other vectors with cosine ``least`` or more), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    that vector. Vectors that are null, zero or hold null or non-finite
    components, and rows without an id, link with nothing. Links are counted
    between all members of a component, in blocks of bounded size and without
    writing out pairs.

    Equal vectors are collapsed first. Rounds of sorted passes then find the
    components, each with new orders and twice the reach of the one before,
    until ``RECALL`` of the links of a sample of vectors are found or the reach covers the table.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    good = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    equal = [F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("hash2")]
    groups = (good.groupBy(*equal).agg(F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"), F.count("*").alias("size"))
              .checkpoint())
    centre, links, done, reach, recall = mean_direction(groups), None, 0, REACH, 0.0
    rows = groups.count()
    while recall < RECALL and (links is None or reach < 2 * rows):
        found = sorted_projection_links(groups, least, centre, done, PASSES, reach).checkpoint()
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links).withColumnRenamed("id", "vec_id")
        placed = groups.join(labels, "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id")).checkpoint()
        recall = probe_recall(placed.select("vec_id", "embedding", "component"), least)
        done, reach = done + PASSES, 2 * reach
    repeated = broadcast_if_small(placed.filter("size > 1").select("hash", "hash2", "component"))
    labels = (labels.unionByName(good.select("vec_id", *equal).join(repeated, ["hash", "hash2"]).select("vec_id", "component"))
              .groupBy("vec_id").agg(F.min("component").alias("component")).checkpoint())
    members = good.join(labels, "vec_id").select("component", "vec_id", "embedding").checkpoint()

    def count(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame(columns=["vec_id", "links"])
        near = _near(_unit(a["embedding"]), _unit(b["embedding"]), least) & (a["vec_id"].to_numpy()[:, None] != b["vec_id"].to_numpy())
        return pd.DataFrame({"vec_id": a["vec_id"], "links": near.sum(axis=1)})

    links = block_join(members, members, "component", count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (vectors.select("vec_id").join(links, "vec_id", "left").join(labels, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels: cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
