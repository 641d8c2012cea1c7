"""Find the nearest vectors by inner product.

The vectors are dealt out to shards, and each shard gets a hierarchical
navigable small-world graph: a search walks from vector to nearer vector, first
over a few long links, then over many short ones. A graph is stored as flat
arrays of neighbour numbers. Every query runs on every shard, and the shards'
results are merged.

Inner products do not make a metric, so the graph measures angles between
vectors that got one more component, which gives all of them the same length
and leaves every inner product with a query as it was. Equal vectors are one
node that lists its smallest ids.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from crashlens.llm.components import staged

SHARD_VECTORS = 4096
#: Queries that are searched for together.
BLOCK_QUERIES = 4096
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 64, 96


class SmallWorld:
    """A navigable graph over vectors of equal length.

    ``links`` has an array for each layer, lowest first: a row of neighbour
    numbers for each node, -1 where there are fewer. Upper layers hold the
    nodes whose ``levels`` reach them.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], levels: np.ndarray, entry: int):
        self.vectors, self.links, self.levels, self.entry = vectors, links, levels, entry
        self.seen, self.turn = np.zeros(len(vectors), dtype=np.int64), 0

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Insert the vectors one by one."""
        vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        random = np.random.default_rng(3).random(len(vectors))
        levels = np.minimum(-np.log(np.maximum(random, 1e-12)) / np.log(LINKS), 8).astype(np.int64)
        top = int(levels.max()) if len(levels) else 0
        graph = cls(vectors, [np.full((len(vectors), LINKS * (1 + (k == 0))), -1, dtype=np.int32)
                              for k in range(top + 1)], levels, 0)
        graph.degree = np.zeros((top + 1, len(vectors)), dtype=np.int64)
        for node in range(1, len(vectors)):
            graph._insert(node)
        return graph

    def _walk(self, query: np.ndarray, start: list[int], layer: int, width: int) -> list[tuple[float, int]]:
        """About the ``width`` nearest nodes of a layer, as (nearness, node)."""
        self.turn += 1
        links, vectors, seen, turn = self.links[layer], self.vectors, self.seen, self.turn
        seen[start] = turn
        near = [(float(vectors[node] @ query), node) for node in start]
        ahead = [(-score, node) for score, node in near]
        near.sort()
        ahead.sort()
        while ahead:
            score, node = heappop(ahead)
            if len(near) >= width and -score < near[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[seen[around] != turn]
            if not len(around):
                continue
            seen[around] = turn
            scores = vectors[around] @ query
            if len(near) >= width:
                better = scores > near[0][0]
                around, scores = around[better], scores[better]
            for score, other in zip(scores.tolist(), around.tolist(), strict=True):
                if len(near) < width:
                    heappush(near, (score, other))
                elif score > near[0][0]:
                    heappushpop(near, (score, other))
                else:
                    continue
                heappush(ahead, (-score, other))
        return near

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Near nodes in different directions: each nearer to the new one than to those chosen before."""
        near = sorted(near, reverse=True)
        nodes = [node for _, node in near]
        among = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        closest = np.full(len(nodes), -np.inf)
        for place, (score, _) in enumerate(near):
            if closest[place] <= score:
                chosen.append(place)
                np.maximum(closest, among[place], out=closest)
                if len(chosen) == most:
                    break
        if len(chosen) < most // 2:
            taken = set(chosen)
            chosen += [place for place in range(len(nodes)) if place not in taken][: most // 2 - len(chosen)]
        return [nodes[place] for place in chosen]

    def _insert(self, node: int) -> None:
        query, start = self.vectors[node], [self.entry]
        level, top = int(self.levels[node]), int(self.levels[self.entry])
        for layer in range(top, level, -1):
            start = [max(self._walk(query, start, layer, 1))[1]]
        for layer in range(min(level, top), -1, -1):
            near = self._walk(query, start, layer, BUILD_WIDTH)
            start = [other for _, other in near]
            links, degree = self.links[layer], self.degree[layer]
            others = self._spread(near, LINKS)
            links[node, : len(others)] = others
            degree[node] = len(others)
            for other in others:
                if degree[other] < links.shape[1]:
                    links[other, degree[other]] = node
                    degree[other] += 1
                else:
                    around = np.append(links[other], node)
                    scores = self.vectors[around] @ self.vectors[other]
                    kept = self._spread(list(zip(scores.tolist(), around.tolist(), strict=True)), links.shape[1])
                    links[other] = -1
                    links[other, : len(kept)] = kept
                    degree[other] = len(kept)
        if level > top:
            self.entry = node

    def search(self, query: np.ndarray, width: int) -> list[int]:
        """About the ``width`` nearest nodes, in no order."""
        start = [self.entry]
        for layer in range(int(self.levels[self.entry]), 0, -1):
            start = [max(self._walk(query, start, layer, 1))[1]]
        return [node for _, node in self._walk(query, start, 0, width)]


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` marks.

    Nearness is the inner product in double precision; equal ones are ranked by
    ascending key. Returns ``query_id``, ``rank`` (from 1), ``key`` and
    ``score``. Every row with a usable vector is a candidate; null and zero
    vectors, vectors with null or non-finite components, vectors of another
    length than most, and null keys take no part. The search is approximate:
    it may miss a near vector, but scores are exact.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")) \
        .where(F.col("id").isNotNull() & _usable(F.col("vector")))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")) \
        .orderBy(F.desc("n"), "width").first()
    width, longest = (sizes["width"], sizes["longest"]) if sizes else (1, 1.0)
    rows = rows.where(F.size("vector") == width)
    # No answer needs more than k + 1 of the ids that share a vector.
    first = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    nodes = staged(spark, rows.select("id", "vector").distinct().withColumn("place", first).where(F.col("place") <= k + 1)
                   .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, list[list[int]]]]] = {}
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            for number in np.unique(shard).tolist():
                mine = batch.filter(pa.array(shard == number))
                parts.setdefault(number, []).append((_rows(mine.column("vector"), width), mine.column("ids").to_pylist()))
        for number, entries in parts.items():
            plain = np.concatenate([rows for rows, _ in entries])
            ids = [own for _, lists in entries for own in lists]
            order = sorted(range(len(ids)), key=lambda i: ids[i][0])  # the same graph in every run
            plain, ids = plain[order], [ids[i] for i in order]
            rest = np.sqrt(np.maximum(longest - (plain * plain).sum(axis=1), 0))
            graph = SmallWorld.build(np.column_stack([plain, rest]) / np.sqrt(longest))
            file = io.BytesIO()
            np.savez(file, plain=plain, vectors=graph.vectors, levels=graph.levels, entry=np.array(graph.entry),
                     ids=np.concatenate(ids), ends=np.cumsum([len(own) for own in ids]),
                     **{f"links{layer}": links for layer, links in enumerate(graph.links)})
            yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int32()), "graph": [file.getvalue()]})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    graphs = staged(spark, dealt.repartition(shards, "shard").mapInArrow(build, "shard int, graph binary"), "graphs")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for n in range(batch.num_rows) for row in batch.slice(n, 1).to_pylist()):
            parts = np.load(io.BytesIO(row["graph"]))
            links = [parts[f"links{layer}"] for layer in range(int(parts["levels"].max()) + 1)]
            graph = SmallWorld(parts["vectors"], links, parts["levels"], int(parts["entry"]))
            plain, ids, ends = parts["plain"], parts["ids"], parts["ends"]
            found = []
            for question in row["questions"]:
                query = np.array(question["vector"])
                nodes = np.array(graph.search(np.append(query, 0).astype(np.float32), max(SEARCH_WIDTH, 2 * k)))
                scores = plain[nodes] @ query
                own = [(-score, other) for score, node in zip(scores.tolist(), nodes.tolist(), strict=True)
                       for other in ids[ends[node - 1] if node else 0 : ends[node]].tolist() if other != question["id"]]
                found += [(question["id"], other, -score) for score, other in sorted(own)[:k]]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in
                                              zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                             ["query_id", "id", "score"])

    asked = rows.where("asks").select("id", "vector").dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    questions = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("questions"))
    pairs = questions.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))) \
        .join(graphs.hint("merge"), "shard").repartition(shards * blocks, "shard", "block")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.select("questions", "graph").mapInArrow(search, "query_id long, id long, score double") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")
