"""Mining hard negatives: for each anchor and each of its nearest positives, the best rows of other labels within a range of scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.shared import saved

# Rows that one task scores, anchors that it scores them for, and anchors that it looks at together.
SHARD_ROWS, BLOCK_ANCHORS, TOGETHER = 20_000, 20_000, 128
# Reference directions, and rows that share one interval of angles to each of them.
REFERENCES, RUN_ROWS = 8, 64
# Below any score of rows that count.
_NONE = np.iinfo("i8").min


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """A vector's components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _with_angles(rows: DataFrame, width: int) -> DataFrame:
    """Add each vector's length ``norm`` and its ``angles`` to the reference directions, which are a few of the vectors."""
    picked = [r.v for r in rows.select("v").orderBy(F.xxhash64("v", "row")).limit(REFERENCES).collect()]
    directions = np.array(picked, "f8").reshape(-1, width)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1)

    @F.arrow_udf("struct<norm:double,angles:array<double>>")
    def measure(vectors: pa.Array) -> pa.Array:
        v = vectors.flatten().to_numpy().reshape(len(vectors), width).astype("f8")
        norm = np.linalg.norm(v, axis=1)
        angles = np.arccos(np.clip(v @ directions.T / np.maximum(norm, 1)[:, None], -1, 1))
        ends = np.arange(len(v) + 1, dtype="i4") * len(directions)
        return pa.StructArray.from_arrays([pa.array(norm), pa.ListArray.from_arrays(pa.array(ends), pa.array(angles.ravel()))],
                                          ["norm", "angles"])

    return rows.withColumn("m", measure("v")).select(*rows.columns, "m.*")


class Runs:
    """Rows of one shard, ordered so that rows of one label and nearly one direction form runs.

    For each run the smallest and largest angle to every reference direction
    and the smallest and largest length are known. By the triangle inequality
    they bound the angle to any other vector, and so the inner product.
    """

    def __init__(self, rows: pa.Table, width: int):
        angles, labels = _matrix(rows["angles"], len(rows["angles"][0])), rows["label"].to_numpy()
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(rows)), nearest], nearest, labels))
        self.labels, angles, norms = labels[order], angles[order], rows["norm"].to_numpy()[order]
        self.vectors, self.keys, self.ids = _matrix(rows["v"], width)[order], rows["row"].to_numpy()[order], rows["id"].take(order)
        self.id_order = np.argsort(pc.sort_indices(self.ids).to_numpy())
        firsts = np.flatnonzero(np.diff(self.labels, prepend=self.labels[0] - 1))
        self.starts = np.concatenate([np.arange(a, b, RUN_ROWS) for a, b in zip(firsts, [*firsts[1:], len(order)])])
        self.ends = np.append(self.starts[1:], len(order))
        self.run_labels = self.labels[self.starts]
        self.angles = [f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum)]
        self.norms = [f.reduceat(norms, self.starts) for f in (np.minimum, np.maximum)]

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest score that rows of each run can have with each anchor, safe for rounding."""
        (low, high), (short, long_) = self.angles, self.norms
        apart, closest = np.full((len(angles), len(low)), np.pi), np.zeros((len(angles), len(low)))
        for own, a, b in zip(angles.T, low.T, high.T):
            own = own[:, None]
            np.maximum(closest, np.maximum(own - b, a - own), out=closest)
            np.minimum(apart, np.minimum(own + b, 2 * np.pi - own - a), out=apart)
        least, most = np.cos(apart), np.cos(closest)
        spare = 1 + 1e-6 * norms[:, None] * long_
        return (norms[:, None] * np.where(least < 0, long_, short) * least - spare,
                norms[:, None] * np.where(most < 0, short, long_) * most + spare)

    def scores(self, vectors: np.ndarray, wanted: np.ndarray, runs: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Exact scores of runs with the anchors that want them: the rows, the anchors and their scores."""
        # Inner products in doubles are exact below 2 ** 53, and much faster.
        largest = int(np.abs(self.vectors).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        kind = "f8" if largest < 1 << 53 else "i8"
        own, vectors = self.vectors.astype(kind), vectors.astype(kind)
        for run in runs.tolist():
            anchors = np.flatnonzero(wanted[:, run])
            if len(anchors):
                rows = slice(self.starts[run], self.ends[run])
                yield rows, anchors, (vectors[anchors] @ own[rows].T).astype("i8")

    def best(self, scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` of some rows with the highest scores, ties by id."""
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
        return at[np.lexsort((self.keys[at], self.id_order[at], -scores[at]))][:k]


def _by_label(anchors: pa.Table) -> Iterator[pa.Table]:
    """Anchors of one label, a few at a time."""
    anchors = anchors.combine_chunks().sort_by([("label", "ascending"), ("row", "ascending")])
    firsts = np.flatnonzero(np.diff(anchors["label"].to_numpy(), prepend=anchors["label"][0].as_py() - 1))
    for a, b in zip(firsts.tolist(), [*firsts.tolist()[1:], len(anchors)]):
        for start in range(a, b, TOGETHER):
            yield anchors.slice(start, min(TOGETHER, b - start))


def _positives(width: int, k: int):
    """A function that finds the ``k`` best other rows of each anchor's label in one shard."""
    def search(rows: Runs, anchors: pa.Table) -> Iterator[tuple]:
        vectors, keys = _matrix(anchors["v"], width), anchors["row"].to_numpy()
        _, most = rows.bounds(_matrix(anchors["angles"], len(anchors["angles"][0])), anchors["norm"].to_numpy())
        own = np.flatnonzero(rows.run_labels == anchors["label"][0].as_py())
        if not len(own):
            return
        first, last = rows.starts[own[0]], rows.ends[own[-1]]
        scores, top = np.full((len(anchors), last - first), _NONE), np.full((len(anchors), k), _NONE)
        for run in own[np.argsort(-most[:, own].max(axis=0), kind="stable")]:  # the most promising first
            wanted = most >= top.min(axis=1)[:, None]
            for at, who, found in rows.scores(vectors, wanted, np.array([run])):
                found = np.where(rows.keys[at] == keys[who][:, None], _NONE, found)
                scores[who, at.start - first:at.stop - first] = found
                both = np.concatenate([top[who], found], axis=1)
                top[who] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        for i, key in enumerate(keys.tolist()):
            all_scores = scores[i]
            at = np.flatnonzero((all_scores > _NONE) & (all_scores >= top[i].min()))
            whole = np.full(len(rows.keys), _NONE)
            whole[first:last] = all_scores
            for j in rows.best(whole, at + first, k).tolist():
                yield key, 0, j, int(whole[j])

    return search


def _negatives(width: int, k: int, low: int, high: int):
    """A function that finds, for each positive of each anchor, the ``k`` best rows of other labels in one shard."""
    def search(rows: Runs, anchors: pa.Table) -> Iterator[tuple]:
        vectors, goals = _matrix(anchors["v"], width), anchors["positive_scores"].to_pylist()
        least, most = rows.bounds(_matrix(anchors["angles"], len(anchors["angles"][0])), anchors["norm"].to_numpy())
        # 100 times a score must be from low to high times that of the positive.
        ranges = [[(-(-low * p // 100), high * p // 100) for p in own] for own in goals]
        floor = np.array([min(a for a, _ in own) for own in ranges])[:, None]
        ceiling = np.array([max(b for _, b in own) for own in ranges])[:, None]
        wanted = (most >= floor) & (least <= ceiling)
        other = np.flatnonzero(rows.run_labels != anchors["label"][0].as_py())
        scores = np.full((len(anchors), len(rows.keys)), _NONE)
        for at, who, found in rows.scores(vectors, wanted, other):
            scores[who, at] = found
        for i, key in enumerate(anchors["row"].to_pylist()):
            near = np.flatnonzero((scores[i] >= floor[i]) & (scores[i] <= ceiling[i]))
            for rank, (a, b) in enumerate(ranges[i]):
                at = near[(scores[i][near] >= a) & (scores[i][near] <= b)]
                for j in rows.best(scores[i], at, k).tolist():
                    yield key, rank, j, int(scores[i][j])

    return search


def _searched(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], width: int, search) -> DataFrame:
    """Every shard of the rows searched for every block of the anchors: ``anchor``, ``positive``, ``id``, ``row`` and ``score``."""
    shards, blocks = counts[0] // SHARD_ROWS + 1, counts[1] // BLOCK_ANCHORS + 1
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n).cast("long"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.withColumns({"shard": dealt("row", shards), "block": each(blocks)})
    anchors = anchors.withColumns({"block": dealt("row", blocks), "shard": each(shards)})
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # columns of their own, as both come from one table
    id_type = rows.schema["id"].dataType
    schema = pa.schema([("anchor", pa.int64()), ("positive", pa.int32()), ("id", to_arrow_type(id_type)),
                        ("row", pa.int64()), ("score", pa.int64())])

    def find(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            return schema.empty_table()
        runs = Runs(own.combine_chunks(), width)
        found = [hit for some in _by_label(asked) for hit in search(runs, some)]
        anchor, positive, at, score = (np.array([hit[i] for hit in found], "i8") for i in range(4))
        return pa.Table.from_arrays([pa.array(anchor), pa.array(positive.astype("i4")), runs.ids.take(at).combine_chunks(),
                                     pa.array(runs.keys[at]), pa.array(score)], schema=schema)

    return rows.groupBy("shard", "block").cogroup(anchors.groupBy("shard", "block")).applyInArrow(
        find, f"anchor long, positive int, id {id_type.simpleString()}, row long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as one of its positives does.

    Vectors are scaled and rounded down to whole numbers, and scores are their
    inner products, which must fit 64 bits. An anchor's positives are its
    ``positives`` best other rows of the same label. For each positive, those of
    the other labels' rows count whose score is from ``low`` to ``high`` percent
    of the positive's, and the best ``negatives`` of them are returned, ranked
    from 1. Equal scores are ranked by id.

    Rows without a label or with a null or not finite component take no part. A
    shorter vector is taken to end in zeros. Rows that repeat an id are rows of
    their own; other columns are ignored. Labels are whole numbers.

    Rows are dealt into shards. Every shard is searched for every anchor, twice:
    for positives, then for negatives. Only runs of rows whose angles allow a
    score that counts are scored.
    """
    used = saved(rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
        whole_numbers(vector_col, scale).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).filter(
            "label is not null and v is not null"))
    n, n_anchors, width = used.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("v"))).first()
    width = max(width or 0, 1)
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), width - F.size("v")))
    used = saved(_with_angles(used.withColumn("v", padded), width))
    anchors, used, counts = used.filter("anchor").drop("anchor", "id"), used.drop("anchor"), (n, n_anchors)

    order = [F.desc("score"), F.asc("id"), F.asc("row")]
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(*order))
    found = _searched(used, anchors, counts, width, _positives(width, positives))
    near = saved(found.withColumn("rank", rank).filter(F.col("rank") <= positives).groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")))

    asked = anchors.join(near.select(F.col("anchor").alias("row"), F.col("positives.score").alias("positive_scores")), "row")
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(*order))
    found = _searched(used, asked, counts, width, _negatives(width, negatives, low, high))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    names = used.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return best.join(near, "anchor").join(names, "anchor").select(
        "anchor_id", F.col("positives")[F.col("positive")]["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positives")[F.col("positive")]["score"].alias("positive_score"), F.col("score").alias("negative_score"))
