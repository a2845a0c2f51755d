"""Exact search for the vectors of largest inner product, with cover trees on both sides.

The vectors are cut into cells around a few far-apart centres, and large cells into blocks. Each
query first searches the block it lies in. Its k-th score there bounds what other cells must reach:
no vector of a cell scores more than the cell's centre plus the query's length times the cell's
radius. In a block, the queries and the candidates each form a tree of nodes with covering radii,
and pairs of nodes are dropped whose bound is below the worst k-th score of the query node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.sinks import materialize

CELLS = 64
CENTRE_SAMPLE = 4096
BLOCK_VECTORS = 8192
LEAF = 128
SCALE = 64


def _far_apart(x: np.ndarray, n: int) -> np.ndarray:
    """Row numbers of up to n distinct vectors, each the farthest from those before it."""
    chosen, gap = [0], ((x - x[0]) ** 2).sum(1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((x - x[chosen[-1]]) ** 2).sum(1))
    return np.array(chosen)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * (x @ centres.T), axis=1)


@dataclass
class Node:
    """Rows covered by a ball around one of them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float
    children: list[Node] = field(default_factory=list)

    @staticmethod
    def cover(x: np.ndarray, rows: np.ndarray) -> Node:
        own = x[rows]
        centre = own[np.argmin(((own - own.mean(0)) ** 2).sum(1))]
        node = Node(rows, centre, float(np.sqrt(((own - centre) ** 2).sum(1).max())), float(np.sqrt((own**2).sum(1).max())))
        if len(rows) > LEAF and node.radius > 0:
            part = _nearest(own, own[_far_apart(own, 8)])
            node.children = [Node.cover(x, rows[part == p]) for p in np.unique(part)]
        return node

    def bound(self, other: Node) -> float:
        """No product of a row here and a row there is larger."""
        reach = float(self.centre @ other.centre) + self.radius * other.longest + other.radius * float(np.linalg.norm(self.centre))
        return reach + 1e-6 * (1 + abs(reach))


def search(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query row, id, score) of the k best candidates with another id for each query, as far as
    they reach its floor. Equal scores go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], ids[order]
    score = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    floors = floors.astype(float).copy()
    stack = [(Node.cover(queries, np.arange(len(queries))), Node.cover(x, np.arange(len(x))))]
    while stack:
        q, r = stack.pop()
        if q.bound(r) < floors[q.rows].min():
            continue
        if q.children and (not r.children or q.radius >= r.radius):
            stack += [(child, r) for child in q.children]
        elif r.children:
            # The most promising node comes off the stack first.
            stack += sorted(((q, child) for child in r.children), key=lambda pair: pair[0].bound(pair[1]))
        else:
            for begin in range(0, len(r.rows), 1024):
                rows = r.rows[begin : begin + 1024]
                new = queries[q.rows] @ x[rows].T
                new[query_ids[q.rows][:, None] == ids[rows]] = -np.inf
                both = np.hstack([score[q.rows], new])
                place = np.hstack([found[q.rows], np.broadcast_to(rows, new.shape)])
                best = np.lexsort((place, -both), axis=1)[:, :k]
                score[q.rows], found[q.rows] = np.take_along_axis(both, best, 1), np.take_along_axis(place, best, 1)
            floors[q.rows] = np.maximum(floors[q.rows], score[q.rows, -1])
    row, column = np.nonzero((score > -np.inf) & (score >= floors[:, None]))
    yield row, ids[found[row, column]], score[row, column]


def _matrix(vectors: pd.Series) -> np.ndarray:
    rows = [np.frombuffer(v, "<i8") for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for own, values in zip(out, rows):
        own[: len(values)] = values
    return out


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, out = [], []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if i is None or not vector.is_valid or vector.values.null_count:
                continue
            values = np.asarray(vector.values, np.float64)
            if np.isfinite(values).all():
                ids.append(i)
                out.append(np.floor(SCALE * values).astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["vec_id", "vector"])


def _results(row, ids, score, query_ids) -> pd.DataFrame:
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids, "score": score.astype(np.int64)})


_FOUND = "query_id long, vec_id long, score long"


def top_products(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the k largest inner products of each query with all other
    vectors, fewer if there are fewer.

    `vectors` has vec_id and vector; queries are the rows whose vec_id is divisible by `every`.
    Components x count as floor(SCALE * x). Rows with a NULL id, or a vector that is NULL or holds
    NULL or non-finite components, take no part; shorter vectors are filled up with zeros. Of rows
    that repeat a vec_id one counts. The centres come from a sample of at most about CENTRE_SAMPLE
    rows; they only decide how much is skipped.
    """
    ready = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(_scaled, "vec_id long, vector binary")
    ready = materialize(ready.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    n = ready.count()
    sample = ready.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * CENTRE_SAMPLE // max(n, 1)).toPandas()
    sample = sample if len(sample) else ready.limit(1).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = _matrix(sample.sort_values("vec_id")["vector"])
    centres = known[_far_apart(known, CELLS)]
    wide = lambda x: (np.pad(x, ((0, 0), (0, max(0, centres.shape[1] - x.shape[1])))), np.pad(centres, ((0, 0), (0, max(0, x.shape[1] - centres.shape[1])))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, c = wide(_matrix(rows["vector"]))
            cell = _nearest(x, c)
            yield rows.assign(cell=cell.astype(np.int32), far=np.sqrt(((x - c[cell]) ** 2).sum(1)))

    placed = materialize(ready.mapInPandas(place, "vec_id long, vector binary, cell int, far double"), "cells")
    # At most CELLS rows.
    cells = {r["cell"]: (r["far"], -(-r["n"] // BLOCK_VECTORS)) for r in placed.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect()}
    blocks = F.element_at(F.create_map(*[F.lit(x) for c, (_, b) in cells.items() for x in (c, b)]), F.col("cell"))
    placed = placed.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))
    queries = placed.where(F.col("vec_id") % every == 0)

    def at_home(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows[rows["vec_id"] % every == 0]
        if not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids, asked_ids = _matrix(rows["vector"]), rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        (found,) = search(x[rows["vec_id"].to_numpy() % every == 0], asked_ids, np.full(len(asked), -np.inf), x, ids, k)
        return _results(*found, asked_ids)

    home = materialize(placed.groupBy("cell", "block").applyInPandas(at_home, _FOUND), "home-results")
    floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))

    def travel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = np.array(sorted(cells))
        radius = np.array([cells[c][0] for c in numbers])
        for rows in batches:
            x, c = wide(_matrix(rows["vector"]))
            reach = x @ c[numbers].T + np.sqrt((x**2).sum(1))[:, None] * radius
            floor = rows["floor"].to_numpy(float, na_value=-np.inf)
            row, cell = np.nonzero(reach + 1e-6 * (1 + np.abs(reach)) >= floor[:, None])
            count = np.array([cells[c][1] for c in numbers])[cell]
            block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row, cell = np.repeat(row, count), np.repeat(numbers[cell], count)
            away = (cell != rows["cell"].to_numpy()[row]) | (block != rows["block"].to_numpy()[row])
            out = rows[["vec_id", "vector"]].iloc[row[away]]
            yield out.assign(floor=floor[row[away]], cell=cell[away].astype(np.int32), block=block[away].astype(np.int32))

    asked = queries.join(floors, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "vector", "cell", "block", "floor")
    sent = asked.mapInPandas(travel, "vec_id long, vector binary, floor double, cell int, block int")

    def abroad(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        both = _matrix(pd.concat([asked["vector"], rows["vector"]]))
        ids = asked["vec_id"].to_numpy()
        (found,) = search(both[: len(asked)], ids, asked["floor"].to_numpy(), both[len(asked) :], rows["vec_id"].to_numpy(), k)
        return _results(*found, ids)

    others = sent.groupBy("cell", "block").cogroup(placed.groupBy("cell", "block")).applyInPandas(abroad, _FOUND)
    ranked = home.unionByName(others).selectExpr("*", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
