"""Near-duplicate vectors by small-world graphs, one per shard, that every vector queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .small_world import SmallWorld
from .storage import saved

AUDITED = 128


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _audited(graph: SmallWorld, queries: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """All near pairs, with the beam widened until a sample of the queries finds ``recall`` of its true links."""
    beam = 32
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
    there = int((sample @ graph.vectors.T >= least).sum())
    while beam < len(graph.vectors) and len(graph.within(sample, least, beam)[0]) < recall * there:
        beam *= 2
    if beam >= len(graph.vectors):  # as wide as the shard: compare with all of it
        return np.nonzero(queries @ graph.vectors.T >= least)
    return graph.within(queries, least, beam)


def _lowest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest one that the links reach."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def near_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.98, shard_rows: int = 8192,
                 block_rows: int = 2048, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``threshold`` or more.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (true for that one).  A vector without a label, or that is
    null, empty, zero or holds a null or non-finite component, has no links.
    Vectors of one label must have one length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are searched once and count as often as they occur.
    keys = ["label", "vector"]
    groups = saved(usable.groupBy(*keys).agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    members = saved(usable.join(groups, keys).select("vec_id", "rep", "copies"), "members")

    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
        "label", F.ceil(F.col("n") / shard_rows).alias("shards"), F.ceil(F.col("n") / block_rows).alias("blocks"))
    spread = groups.join(sizes, "label")
    shard = F.pmod(F.xxhash64("rep", F.lit("shard")), "shards").alias("shard")
    block = F.pmod(F.xxhash64("rep", F.lit("block")), "blocks").alias("block")
    wide = "label {0}, shard long, reps array<long>, copies array<long>, units binary, layers array<binary>, entry long"

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("rep")
        graph = SmallWorld.build(_unit(part["vector"]))
        return pd.DataFrame([[key[0], key[1], part["rep"].to_numpy(), part["copies"].to_numpy(), graph.vectors.tobytes(),
                              [x.tobytes() for x in graph.layers], graph.entry]],
                            columns=["label", "shard", "reps", "copies", "units", "layers", "entry"])

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(index):
            return pd.DataFrame({"rep": [], "low": [], "links": []}).astype("int64")
        found, own = index.iloc[0], queries["rep"].to_numpy()
        reps, n = found["reps"], len(found["reps"])
        graph = SmallWorld(np.frombuffer(found["units"]).reshape(n, -1),
                           [np.frombuffer(x, np.int32).reshape(n, -1) for x in found["layers"]], int(found["entry"]))
        a, b = _audited(graph, _unit(queries["vector"]), threshold, recall)
        other = own[a] != reps[b]
        a, b = a[other], b[other]
        links = np.bincount(a, found["copies"][b], len(own)).astype(np.int64)
        nodes, at = np.unique(np.concatenate([own[a], reps[b]]), return_inverse=True)
        low = nodes[_lowest_reachable(at[:len(a)], at[len(a):], len(nodes))]
        return pd.DataFrame({"rep": np.concatenate([own, nodes]), "low": np.concatenate([own, low]),
                             "links": np.concatenate([links, np.zeros(len(nodes), np.int64)])})

    kind = usable.schema["label"].dataType.simpleString()
    index = saved(spread.select("label", "rep", "copies", "vector", shard).groupBy("label", "shard")
                  .applyInPandas(build, wide.format(kind)), "graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = spread.select("label", "rep", "vector", block, every("shards").alias("shard"))
    met = index.join(sizes, "label").select(*index.columns, every("blocks").alias("block"))
    by = ["label", "shard", "block"]
    found = saved(asked.groupBy(*by).cogroup(met.groupBy(*by)).applyInPandas(search, "rep long, low long, links long"), "found")

    edges = members.select(F.col("vec_id").alias("a"), F.col("rep").alias("b")).union(
        found.filter("rep != low").select("rep", "low"))
    linked = members.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep").select(
        F.col("vec_id").alias("_id"), (F.col("links") + F.col("copies") - 1).alias("links"))
    components = connected_components(edges)
    return (rows.select("vec_id").join(linked.distinct(), F.col("vec_id") == F.col("_id"), "left")
            .join(components, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
