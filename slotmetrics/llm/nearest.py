"""Exact search for the vectors with the largest inner products, by KD-trees over shards."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.session import cut_lineage

_SHARD_POINTS = 8192
_BLOCK_QUERIES = 16_384
_LEAF_POINTS = 128
_MOST_CUTS = 10
_SAMPLE_OF_REGION = 16


class Tree:
    """A KD-tree: each node halves its points at the median of their widest dimension.

    Every node knows the tight box around its points, and their least id for breaking ties.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.low, self.high, self.least, self.below, self.members = [], [], [], [], []
        self._build(np.arange(len(ids)))
        self.low, self.high, self.least = np.array(self.low), np.array(self.high), np.array(self.least)

    def _build(self, members: np.ndarray) -> int:
        node, inside = len(self.least), self.points[members]
        low, high = inside.min(axis=0), inside.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.least.append(self.ids[members].min())
        self.below.append(())
        self.members.append(members)
        if len(members) > _LEAF_POINTS:
            half = len(members) // 2
            order = np.argpartition(inside[:, np.argmax(high - low)], half)
            self.members[node] = None
            self.below[node] = self._build(members[order[:half]]), self._build(members[order[half:]])
        return node

    def search(self, own: int, query: np.ndarray, k: int, bound: int | None) -> list[tuple[int, int]]:
        """The (score, -id) of the ``k`` best points other than ``own``, best first.

        Best-first: the node whose box allows the highest score comes next, and the search ends
        where no box can beat the kth score. ``bound`` is a kth score known from elsewhere.
        """
        most = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        queue, best = [(-int(most[0]), int(self.least[0]), 0)], []
        while queue:
            reach, least, node = heapq.heappop(queue)
            if bound is not None and -reach < bound or len(best) == k and (-reach, -least) < best[-1]:
                break
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(queue, (-int(most[child]), int(self.least[child]), child))
                continue
            members = self.members[node]
            scores, ids = self.points[members] @ query, self.ids[members]
            floor = max(best[-1][0] if len(best) == k else scores.min(), scores.min() if bound is None else bound)
            near = np.flatnonzero((scores >= floor) & (ids != own))
            near = near[np.lexsort((ids[near], -scores[near]))[:k]]
            best = sorted([*best, *zip(scores[near].tolist(), (-ids[near]).tolist())], reverse=True)[:k]
        return best


_FOUND = "query_id long, vec_id long, score long"
_VISIT = "id long, vector array<long>, width int, home_region int, home_shard int, bound long, region int"
_BOX = "width int, region int, low array<long>, high array<long>, points long"


def _matrix(rows: pa.Table | pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return pa.table(rows.columns, rows.schema.names)[column].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    widths = batch["width"].to_numpy()
    for width in np.unique(widths).tolist():
        yield width, batch.take(pa.array(np.flatnonzero(widths == width)))


class Regions:
    """The first cuts of a KD-tree over all vectors, for each length of vector.

    Node ``n`` parts its vectors at ``cut[n]`` on dimension ``axis[n]`` and has the nodes ``2n`` and
    ``2n + 1`` below it; a node without a dimension is a region.
    """

    def __init__(self, sample: dict[int, np.ndarray], depth: int) -> None:
        self.depth, self.axis, self.cut = depth, {}, {}
        for width, points in sample.items():
            self.axis[width], self.cut[width] = np.full(2 << depth, -1), np.zeros(2 << depth, np.int64)
            self._part(width, 1, points)

    def _part(self, width: int, node: int, points: np.ndarray) -> None:
        spread = np.ptp(points, axis=0)
        if node >> self.depth or not spread.any():
            return
        values = points[:, np.argmax(spread)]
        cut = max(np.partition(values, len(values) // 2)[len(values) // 2], values[values > values.min()].min())
        self.axis[width][node], self.cut[width][node] = np.argmax(spread), cut
        self._part(width, 2 * node, points[values < cut])
        self._part(width, 2 * node + 1, points[values >= cut])

    def of(self, points: np.ndarray) -> np.ndarray:
        """The region of each vector."""
        width, found = points.shape[1], np.ones(len(points), np.int64)
        if width in self.axis:
            for _ in range(self.depth):
                axis = self.axis[width][found]
                above = points[np.arange(len(points)), axis] >= self.cut[width][found]
                found = np.where(axis < 0, found, 2 * found + above)
        return found

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _by_width(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(self.of(_matrix(rows)), pa.int32())], [*rows.schema.names, "region"])


def _boxes_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The box around a partition's vectors in each region, and their number."""
    boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, int]] = {}
    for batch in batches:
        for width, rows in _by_width(batch):
            points, regions = _matrix(rows), rows["region"].to_numpy()
            order = np.argsort(regions, kind="stable")
            names, starts, sizes = np.unique(regions[order], return_index=True, return_counts=True)
            lows, highs = (f.reduceat(points[order], starts, axis=0) for f in (np.minimum, np.maximum))
            for region, low, high, size in zip(names.tolist(), lows, highs, sizes.tolist()):
                held = boxes.get((width, region), (low, high, 0))
                boxes[width, region] = np.minimum(low, held[0]), np.maximum(high, held[1]), held[2] + size
    rows = [{"width": w, "region": r, "low": low, "high": high, "points": size} for (w, r), (low, high, size) in boxes.items()]
    yield pa.RecordBatch.from_pylist(rows, _BOX_SCHEMA)


_LONGS = pa.list_(pa.int64())
_BOX_SCHEMA = pa.schema([("width", pa.int32()), ("region", pa.int32()), ("low", _LONGS), ("high", _LONGS), ("points", pa.int64())])


def _joint_box(boxes: pa.Table) -> pa.Table:
    low, high = _matrix(boxes, "low").min(axis=0), _matrix(boxes, "high").max(axis=0)
    row = {"width": boxes["width"][0].as_py(), "region": boxes["region"][0].as_py(), "low": low, "high": high}
    return pa.Table.from_pylist([row | {"points": sum(boxes["points"].to_pylist())}], _BOX_SCHEMA)


def _promising(boxes: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeat each query for every region whose box allows a score of at least its ``bound``."""
    held = {}
    for width in set(boxes["width"].to_pylist()):
        own = boxes.filter(pc.equal(boxes["width"], width))
        held[width] = own["region"].to_numpy(), _matrix(own, "low").T, _matrix(own, "high").T

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows in _by_width(batch):
                if width not in held:
                    continue
                regions, low, high = held[width]
                for start in range(0, len(rows), 1024):
                    some = rows.slice(start, 1024)
                    queries = _matrix(some)
                    most = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
                    bound = some["bound"].fill_null(np.iinfo(np.int64).min).to_numpy()
                    query, region = np.nonzero(most >= bound[:, None])
                    for at in range(0, len(query), 8192):
                        taken = some.take(pa.array(query[at : at + 8192]))
                        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(regions[region[at : at + 8192]], pa.int32())], [*taken.schema.names, "region"])

    return visits


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if len(points) and len(queries):
            tree = Tree(points["id"].to_numpy(), _matrix(points))
            for own, query, bound in zip(queries["id"].to_pylist(), _matrix(queries), queries["bound"].to_pylist()):
                rows += [(own, -minus, score) for score, minus in tree.search(own, query, k, bound)]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def _deal(rows: DataFrame, into: str, name: str, salt: str) -> DataFrame:
    """``name``: one of ``into`` numbers from zero, by a hash of the id."""
    return rows.withColumn(name, F.pmod(F.xxhash64("id", F.lit(salt)), F.col(into)).cast("int"))


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's ``k`` best vectors.

    Both tables have ``id`` (long) and ``vector`` (array of longs, small enough for their products
    to fit a long). The score is the inner product; equal scores rank by the smaller id. A query
    meets every vector of its own length but those with its own id. Null ids, and null, empty or
    incomplete vectors take no part; repeated rows are found repeatedly.

    Vectors that lie near each other share a region: the first cuts of one tree, set on a sample of
    16 vectors a region. There are at most 1024 regions for each length of vector, with one tight box
    each. A region is dealt to shards of bounded size, each with a KD-tree. Every query first searches
    one shard of the region it lies in. Its kth score there rules out all regions whose box allows no
    such score, and bounds the search of the others. The sample decides where vectors lie, never
    which are found.
    """
    whole = "id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    points, asked = (rows.where(whole).select("id", "vector", F.size("vector").alias("width")) for rows in (vectors, queries))
    depth = min(_MOST_CUTS, ceil(log2(max(1, points.count() / _SHARD_POINTS))))
    sample = points.orderBy(F.xxhash64("id"), "id").limit(_SAMPLE_OF_REGION << depth).toArrow()
    regions = Regions({width: _matrix(rows) for batch in sample.combine_chunks().to_batches() for width, rows in _by_width(batch)}, depth)
    placed = "id long, vector array<long>, width int, region int"
    points, asked = points.mapInArrow(regions.place, placed), asked.mapInArrow(regions.place, placed)

    boxes = cut_lineage(points.mapInArrow(_boxes_of_part, _BOX).groupBy("width", "region").applyInArrow(_joint_box, _BOX))
    sizes = F.broadcast(boxes.select("width", "region", F.ceil(F.col("points") / _SHARD_POINTS).alias("shards")))
    points = _deal(points.join(sizes, ["width", "region"]), "shards", "shard", "shard").drop("shards")
    asked = _deal(asked.join(sizes, ["width", "region"], "left"), "shards", "home_shard", "home").drop("shards")
    first = asked.where("home_shard is not null").withColumnRenamed("home_shard", "shard").withColumn("bound", F.lit(None).cast("long"))
    by = ["width", "region", "shard"]
    near = cut_lineage(points.groupBy(*by).cogroup(first.groupBy(*by)).applyInArrow(_search(k), _FOUND))

    bounds = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound")).withColumnRenamed("query_id", "id")
    bounded = asked.withColumnRenamed("region", "home_region").join(bounds, "id", "left")
    bounded = bounded.select("id", "vector", "width", "home_region", "home_shard", "bound")
    visits = bounded.mapInArrow(_promising(boxes.toArrow()), _VISIT)
    blocks = F.broadcast(visits.groupBy("width", "region").agg(F.ceil(F.count("*") / _BLOCK_QUERIES).alias("blocks")))
    away = visits.join(sizes, ["width", "region"]).withColumn("shard", F.explode(F.expr("sequence(0, cast(shards as int) - 1)")))
    away = away.where("not (region <=> home_region and shard <=> home_shard)")
    away = _deal(away.join(blocks, ["width", "region"]), "blocks", "block", "block").drop("blocks")
    copies = points.join(blocks, ["width", "region"]).withColumn("block", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)"))).drop("blocks")
    by = [*by, "block"]
    near = near.unionByName(copies.groupBy(*by).cogroup(away.groupBy(*by)).applyInArrow(_search(k), _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
