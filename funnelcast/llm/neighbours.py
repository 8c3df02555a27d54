"""Nearest neighbours by cosine with vantage-point trees, one per shard of the vectors.

On unit vectors the largest cosine is the smallest straight distance, which obeys the
triangle inequality. A tree node splits its vectors by their distance from a vantage point
and keeps the range of distances on each side, so a side that cannot hold anything nearer
than what a query has found is left out. ``prune`` multiplies the gap to a side before that
test: 1 gives exact answers, more prunes more and may miss some.

Shards are regions of the space, cut the same way around vantage points from a bounded sample.
Each shard's tree is built once and stored. A query first searches the region it lies in, and
then only those regions that may hold something nearer than what it found there.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm.tasks import durable

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 256
PRUNE = 1.25
# Vectors from which the regions are cut. All vectors are indexed; the sample only places the borders.
SAMPLE_ROWS = 32768
REGION_SAMPLE_ROWS = 16
# Distances of nearly equal unit vectors are exact to about 2e-8.
SLACK = 1e-7


class Regions:
    """Cuts the space of unit vectors into numbered regions with about equal shares of ``units``."""

    def __init__(self, units: np.ndarray, count: int):
        self.nodes: list[tuple] = []
        self.count = 0
        pending = [(np.arange(len(units)), count, None, 0)]
        while pending:
            rows, share, parent, side = pending.pop()
            number = len(self.nodes)
            if parent is not None:
                self.nodes[parent][2][side] = number
            apart = _distances(units[rows], units[rows[:1]])[:, 0] if share > 1 else np.zeros(1)
            border = np.median(apart)
            near = apart < border
            if not near.any():  # one region is left, or all are as far from the vantage point
                self.nodes.append((None, self.count, None))
                self.count += 1
                continue
            self.nodes.append((units[rows[0]], border, [0, 0]))
            pending += [(rows[near], share // 2, number, 0), (rows[~near], share - share // 2, number, 1)]

    def of(self, units: np.ndarray) -> np.ndarray:
        """The region that each vector lies in."""
        found = np.zeros(len(units), dtype=np.int64)
        pending = [(0, np.arange(len(units)))]
        while pending:
            number, rows = pending.pop()
            point, border, sides = self.nodes[number]
            if point is None:
                found[rows] = border
            elif len(rows):
                near = _distances(units[rows], point[None])[:, 0] < border
                pending += [(sides[0], rows[near]), (sides[1], rows[~near])]
        return found

    def within(self, units: np.ndarray, reach: np.ndarray, prune: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's row and a region that may hold something within its ``reach``."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        pending = [(0, np.arange(len(units)))]
        while pending:
            number, rows = pending.pop()
            point, border, sides = self.nodes[number]
            if point is None:
                found.append((rows, np.full(len(rows), border)))
            elif len(rows):
                beyond = _distances(units[rows], point[None])[:, 0] - border
                pending += [(sides[0], rows[beyond * prune <= reach[rows] + SLACK]),
                            (sides[1], rows[-beyond * prune <= reach[rows] + SLACK])]
        rows, regions = zip(*found, strict=True)
        return np.concatenate(rows), np.concatenate(regions)


class VantagePointTree:
    """An index over the rows of ``units``, vectors of length one."""

    def __init__(self, units: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.units = units
        self.nodes: list[tuple] = []
        pending = [(np.arange(len(units)), None, 0)]
        while pending:
            rows, parent, side = pending.pop()
            number = len(self.nodes)
            if parent is not None:
                self.nodes[parent][2][side] = number
            if len(rows) <= leaf_rows:
                self.nodes.append((rows, None, None, None))
                continue
            point = units[rows[0]]
            apart = _distances(point[None], units[rows])[0]
            order = np.argsort(apart, kind="stable")
            near, far = order[:len(order) // 2], order[len(order) // 2:]
            ranges = [(apart[part].min(), apart[part].max()) for part in (near, far)]
            self.nodes.append((None, point, [0, 0], ranges))
            pending += [(rows[far], number, 1), (rows[near], number, 0)]

    def search(self, queries: np.ndarray, visit, prune: float, reach: np.ndarray) -> None:
        """Offer ``visit(query rows, vector rows)`` every leaf that may hold one of the nearest.

        ``reach`` is how far away a vector may be for each query, and ``visit`` returns it anew.
        """
        reach = reach.copy()
        pending = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while pending:
            number, asking, gaps = pending.pop()
            keep = gaps * prune <= reach[asking] + SLACK
            asking = asking[keep]
            if not len(asking):
                continue
            rows, point, sides, ranges = self.nodes[number]
            if rows is not None:
                reach[asking] = visit(asking, rows)
                continue
            apart = _distances(queries[asking], point[None])[:, 0]
            gap = [np.maximum(np.maximum(low - apart, apart - high), gaps[keep]) for low, high in ranges]
            near_first = gap[0] <= gap[1]
            for first, chosen in ((True, near_first), (False, ~near_first)):
                # The last pushed is searched first: each query goes down its nearer side before the other.
                for side in ((1, 0) if first else (0, 1)):
                    if chosen.any():
                        pending.append((sides[side], asking[chosen], gap[side][chosen]))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _reach(score: np.ndarray) -> np.ndarray:
    """The distance that belongs to a cosine; endless where there is none yet."""
    return np.where(np.isneginf(score), np.inf, np.sqrt(np.maximum(2 - 2 * np.maximum(score, -1), 0)))


class Shard:
    """Some vectors with their ids and the tree over them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.tree = VantagePointTree(vectors / self.lengths[:, None])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, count: int, prune: float) -> pd.DataFrame:
        """The ``count`` nearest vectors for each query, by exact cosine, ties to smaller ids.

        Vectors with a lower cosine than ``known`` are of no use to the query and may be left out.
        """
        ids, vectors, lengths, units = self.ids, self.vectors, self.lengths, self.tree.units
        query_lengths = np.linalg.norm(queries, axis=1)
        asked = queries / query_lengths[:, None]
        best = np.full((len(queries), count), -np.inf)
        best_ids = np.full((len(queries), count), np.iinfo(np.int64).max)

        def visit(asking: np.ndarray, rows: np.ndarray) -> np.ndarray:
            rough = asked[asking] @ units[rows].T
            wanted = np.maximum(best[asking, -1], known[asking])
            q, v = np.nonzero((rough >= wanted[:, None] - 1e-9) & (query_ids[asking][:, None] != ids[rows]))
            if len(q):
                # Scores come from the original vectors, each by the same sum, so that equal vectors tie.
                who, what = asking[q], rows[v]
                score = np.concatenate([(queries[who[i:i + 8192]] * vectors[what[i:i + 8192]]).sum(axis=1)
                                        for i in range(0, len(who), 8192)]) / (query_lengths[who] * lengths[what])
                touched = np.unique(who)
                who = np.concatenate((who, np.repeat(touched, count)))
                score = np.concatenate((score, best[touched].ravel()))
                found = np.concatenate((ids[what], best_ids[touched].ravel()))
                order = np.lexsort((found, -score, who))
                starts = np.searchsorted(who[order], touched)
                top = order[starts[:, None] + np.arange(count)]
                best[touched], best_ids[touched] = score[top], found[top]
            return _reach(np.maximum(best[asking, -1], known[asking]))

        self.tree.search(asked, visit, prune, _reach(known))
        query, place = np.nonzero(np.isfinite(best))
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": best_ids[query, place], "score": best[query, place]})


def usable(vector: str = "embedding") -> Column:
    """True for vectors that have a direction: not null, not zero, every component a finite number."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _regions(vectors: DataFrame, total: int) -> dict[int, Regions]:
    """Regions for each length of vector, cut from a sample of ``SAMPLE_ROWS`` vectors."""
    if total <= SHARD_ROWS:
        return {}
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).toArrow()["embedding"].to_pandas()
    cuts = {}
    for size, part in sample.groupby(sample.map(len)):
        rows = np.stack(part)
        count = min(-(-total * len(part) // (len(sample) * SHARD_ROWS)), len(part) // REGION_SAMPLE_ROWS)
        cuts[size] = Regions(rows / np.linalg.norm(rows, axis=1)[:, None], count)
    return cuts


def _routed(df: DataFrame, cuts: dict[int, Regions], prune: float | None = None) -> DataFrame:
    """``df`` with the ``region`` of each vector, or with all others within reach of what it ``known``."""
    def route(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                if size not in cuts:
                    if prune is None:
                        yield part.assign(size=size, region=0)
                    continue
                rows = np.stack(part["embedding"])
                units = rows / np.linalg.norm(rows, axis=1)[:, None]
                home = cuts[size].of(units)
                if prune is None:
                    yield part.assign(size=size, region=home)
                else:
                    row, region = cuts[size].within(units, _reach(part["known"].to_numpy()), prune)
                    other = region != home[row]
                    yield part.iloc[row[other]].assign(size=size, region=region[other])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInPandas(route, f"{columns}, size int, region bigint")


def _parts(df: DataFrame, rows: int, name: str) -> DataFrame:
    """In how many parts of about ``rows`` rows to deal each region; a row per region, so at most a few thousand."""
    return df.groupBy("size", "region").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))


def _answers(asked: DataFrame, shards: DataFrame, shard_parts: DataFrame, count: int, prune: float) -> DataFrame:
    """The nearest vectors to each asked one in the region that it was sent to."""
    asked = durable(asked)
    blocks = F.broadcast(_parts(asked, QUERY_ROWS, "blocks"))
    region, group = ["size", "region"], ["size", "region", "part", "block"]
    # A shard is copied only where more queries ask it than one task takes.
    trees = shards.join(blocks, region).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    queries = (asked.join(blocks, region).join(F.broadcast(shard_parts), region)
               .withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.col("blocks")).cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("blocks", "parts"))

    def search(tree: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pickle.loads(tree["shard"].iloc[0]).nearest(
            asking["vec_id"].to_numpy(), np.stack(asking["embedding"]), asking["known"].to_numpy(), count, prune)

    return (trees.groupBy(*group).cogroup(queries.groupBy(*group))
            .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, prune: float = PRUNE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``count`` nearest vectors of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are asked
    against all rows with another id. Vectors without a direction take no part, nor do rows with
    a null id. Rows that repeat wholly count once. An id with several vectors is as near as the
    nearest of them. Vectors are compared with those of their own length. Further columns are ignored.
    """
    rows = durable(vectors.where(usable() & F.col("vec_id").isNotNull())
                   .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).distinct())
    # Equal vectors tie, and ties go to smaller ids: beyond the first few, copies can't be among anyone's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = durable(rows.select("vec_id", "embedding").withColumn("copy", F.row_number().over(copies))
                    .where(F.col("copy") <= count + 1).drop("copy"))
    cuts = _regions(index, index.count())

    placed = durable(_routed(index, cuts))
    shard_parts = durable(_parts(placed, SHARD_ROWS, "parts"))

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(part["vec_id"].to_numpy(), np.stack(part["embedding"]))
        return pd.DataFrame([(*key, pickle.dumps(shard))], columns=["size", "region", "part", "shard"])

    shards = durable(placed.join(F.broadcast(shard_parts), ["size", "region"])
                     .withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts")).cast("int"))
                     .groupBy("size", "region", "part").applyInPandas(build, "size int, region bigint, part int, shard binary"))

    nothing = F.lit(float("-inf"))
    queries = rows.where("asks").select("vec_id", "embedding", nothing.alias("known"))
    at_home = durable(_ranked(_answers(_routed(queries, cuts), shards, shard_parts, count, prune), count))
    if not cuts:
        return at_home
    worst = at_home.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
    queries = queries.join(worst, "vec_id", "left").select("vec_id", "embedding", F.coalesce("worst", nothing).alias("known"))
    elsewhere = _answers(_routed(queries, cuts, prune), shards, shard_parts, count, prune)
    return _ranked(at_home.drop("rank").unionByName(elsewhere), count)
