"""Near-duplicate vectors by search in a robust-pruned neighbour graph.

Vectors of one label are dealt to the shards of pivots.  Two linked vectors meet in the shard of the pivot
nearest to the point halfway between them, so each vector goes to every pivot that can be the nearest of
such a point: one for most vectors, several near a border.  Pivots close to each other are one, so a dense
group is not split.  Every shard builds a flat graph: each vector keeps near neighbours that are not
already reached through a nearer one.  The adjacency lists that a vector gets in several shards are united.
Each vector then searches the graphs of its shards from its own place, onwards from its nearest and from
everything in range until nothing new is.  Vectors near each other search together.  A link found in several
shards counts in the first.  All links are verified in double precision.

Equal vectors are one class with a weight.  A shard with too many vectors is dealt into parts, and its
vectors search all of them (those of other parts from the medoid), so no task holds an unbounded group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.llm.components import connected_components
from ladderfill.sources.storage import materialize

DEGREE = 20
ALPHA = 1.2
TOGETHER = 64  # queries of one search


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """List column (equal lengths, finite, not zero) as rows of length 1, in double precision."""
    rows = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def apart(x: np.ndarray, least: float) -> np.ndarray:
    """Rows of ``x`` such that no two have a cosine of ``least`` or more, and every other row has with one of them."""
    open_, kept = np.ones(len(x), bool), []
    for k in range(len(x)):
        if open_[k]:
            kept.append(k)
            open_ &= x @ x[k] < least
    return np.array(kept, np.int64)


def border_width(x: np.ndarray, least: float) -> float:
    """How far a vector's halfway points can lie from it along the line between two pivots.

    At most as far as the points are from the vector.  Where the sample ``x`` spreads over many dimensions,
    only a part of that distance falls on one line; four standard deviations of it are enough.  The squared
    cosine of two vectors is on average 1 / dimensions; a vector's own with itself would hide that in a small sample.
    """
    halfway = np.sqrt(2 - 2 * np.sqrt((1 + least) / 2))
    squares = (np.square(x.T @ x).sum() - len(x)) / max(len(x) * (len(x) - 1), 1)
    return float(halfway * min(1, 4 * np.sqrt(max(squares, 1 / x.shape[1])))) + 1e-9


def reachable(x: np.ndarray, centres: np.ndarray, width: float) -> list[np.ndarray]:
    """For each row, the pivots that can be the nearest of a point halfway to a partner."""
    cosine = x @ centres.T
    nearest = cosine.argmax(1)
    behind = cosine.max(1, keepdims=True) - cosine
    row, column = np.nonzero(behind <= 2 * width)  # pivots are at most 2 apart
    between = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", centres[nearest[row]], centres[column]), 0))
    inside = behind[row, column] <= width * between + 1e-12
    return np.split(column[inside], np.searchsorted(row[inside], np.arange(1, len(x))))


def pruned_neighbours(x: np.ndarray, near: int = 56, far: int = 24) -> np.ndarray:
    """Up to DEGREE neighbours of every row, -1 where there are fewer.

    Candidates are the nearest rows and some random ones, which give the graph its long edges.
    """
    n, rng = len(x), np.random.default_rng(len(x))
    out = np.full((n, DEGREE), -1, np.int64)
    for at in range(0, n, 256):
        own = np.arange(at, min(at + 256, n))
        cosine = x[own] @ x.T
        cosine[np.arange(len(own)), own] = -2
        near_ = np.argpartition(-cosine, min(near, n - 1), axis=1)[:, :near]
        found = np.concatenate([near_, rng.integers(0, n, (len(own), far))], 1)
        close = np.take_along_axis(cosine, found, 1)
        order = np.argsort(-close, axis=1, kind="stable")
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        open_ = close > -1.5
        vectors = x[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        for k in range(DEGREE):
            pick = open_.argmax(1)
            rows = np.flatnonzero(open_[np.arange(len(own)), pick])
            if not len(rows):
                break
            pick = pick[rows]
            out[own[rows], k] = found[rows, pick]
            # Squared distances on the unit sphere are 2 - 2 cosine.
            open_[rows] &= ALPHA ** 2 * (1 - between[rows, pick]) > 1 - close[rows]
            open_[rows, pick] = False
    return out


def both_ways(row: np.ndarray, other: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The edges ``row``-``other`` of a graph of ``n`` rows in both directions: where each row's neighbours begin, and all of them.

    A vector that is among the nearest of no other can only be found through its own neighbours.
    """
    row, other = np.concatenate([row, other]), np.concatenate([other, row])
    return np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]), other[np.argsort(row, kind="stable")]


def neighbours(rows: np.ndarray, links: tuple[np.ndarray, np.ndarray], seen: np.ndarray) -> np.ndarray:
    """The neighbours of ``rows`` that are not ``seen``."""
    begin, other = links
    size = begin[rows + 1] - begin[rows]
    reached = np.zeros(len(seen), bool)
    reached[other[np.repeat(begin[rows + 1] - np.cumsum(size), size) + np.arange(size.sum())]] = True
    return np.flatnonzero(reached & ~seen)


def entries(links: tuple[np.ndarray, np.ndarray], medoid: int) -> np.ndarray:
    """Rows to start from so that every row can be reached: the medoid, and one of each part it does not reach."""
    reached, start = np.zeros(len(links[0]) - 1, bool), []
    for seed in (medoid, *range(len(reached))):
        if not reached[seed]:
            start.append(seed)
            frontier = np.array([seed])
            while len(frontier):
                reached[frontier] = True
                frontier = neighbours(frontier, links, reached)
    return np.array(start)


def range_search(queries: np.ndarray, start: np.ndarray, x: np.ndarray, links: tuple[np.ndarray, np.ndarray],
                 least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``x`` that a search from the rows ``start`` visits, and their cosines (query x visited row).

    The queries search together, so they should be near each other.  A visited row is expanded if it is among
    the ``beam`` nearest yet of a query, or in its range (a cosine of ``least`` or more).
    """
    seen, fresh = np.zeros(len(x), bool), np.unique(start)
    best, visited, cosines = np.full((len(queries), beam), -2.0), [], []
    while len(fresh):
        seen[fresh] = True
        close = queries @ x[fresh].T
        visited.append(fresh)
        cosines.append(close)
        best = np.partition(np.concatenate([best, close], 1), -beam, axis=1)[:, -beam:]
        fresh = neighbours(fresh[(close >= np.minimum(best[:, :1], least)).any(0)], links, seen)
    return np.concatenate(visited), np.concatenate(cosines, 1)


def _build(table: pa.Table) -> pa.Table:
    names = table.column("class").to_numpy()
    links = pruned_neighbours(unit_vectors(table.column("vector"))) if len(names) > 1 else np.full((len(names), 1), -1)
    return pa.table({"class": names, "near": pa.array([names[own[own >= 0]] for own in links], pa.list_(pa.int64()))})


def _earlier(table: pa.Table) -> np.ndarray:
    """Which shards before this one the rows are in as well (row x shard)."""
    lists = table.column("shards").combine_chunks()
    row, shard = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
    before = shard < table.column("shard")[0].as_py()
    names, column = np.unique(shard[before], return_inverse=True)
    member = np.zeros((len(table), len(names)), np.float32)
    member[row[before], column] = 1
    return member


def _graph(lists: pa.Array, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The graph of the sorted ``names`` from each one's list of near names; those in other shards are left out."""
    row, name = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
    place = np.searchsorted(names, name).clip(max=len(names) - 1)
    here = names[place] == name
    return both_ways(row[here], place[here], len(names))


def _search(table: pa.Table, least: float) -> pa.Table:
    names, weight = table.column("class").to_numpy(), table.column("weight").to_numpy()
    node = table.column("node").to_numpy(zero_copy_only=False).astype(bool)
    earlier, vectors = _earlier(table), unit_vectors(table.column("vector"))
    inside, outside = np.flatnonzero(node), np.flatnonzero(~node)
    count, edges = np.zeros(len(names), np.int64), []
    if len(inside):
        inside = inside[np.argsort(names[inside])]
        x = vectors[inside]
        links = _graph(table.column("near").combine_chunks().take(pa.array(inside)), names[inside])
        place = np.full(len(names), -1)
        place[inside] = np.arange(len(inside))
        far = entries(links, int((x @ x.mean(0)).argmax())) if len(outside) else None
        group = np.arange(len(names))  # rows linked so far
        for queries, beam in ((inside, 8), (outside, 32)):
            queries = queries[np.argsort((vectors[queries] @ x[::TOGETHER].T).argmax(1), kind="stable")]  # near ones together
            for at in range(0, len(queries), TOGETHER):
                own = queries[at: at + TOGETHER]
                visited, cosine = range_search(vectors[own], place[own] if node[own[0]] else far, x, links, least, beam)
                near = (cosine >= least).any(0)
                other, found = inside[visited[near]], cosine[:, near] >= least
                shared = earlier[own].any(0)
                found &= (other != own[:, None]) & (earlier[own][:, shared] @ earlier[other][:, shared].T == 0)
                count[own] = found @ weight[other]
                for k in np.flatnonzero((found & (group[other] != group[own][:, None])).any(1)):
                    met, first = np.unique(group[other[found[k]]], return_index=True)
                    new = met != group[own[k]]
                    edges += [(names[own[k]], names[b]) for b in other[found[k]][first[new]]]
                    joined = np.arange(len(names))
                    joined[met] = group[own[k]]
                    group = joined[group]
    ends = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": np.concatenate([names, ends[:, 0]]), "b": np.concatenate([names, ends[:, 1]]),
                     "links": np.concatenate([count, np.zeros(len(ends), np.int64)])})


def _in_spaces(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Id, vector and ``space``: a hash of label and length, null for vectors that link with nothing."""
    vector = F.col(vector_col).cast("array<double>")
    good = (F.col(label_col).isNotNull() & F.coalesce(F.size(vector) > 0, F.lit(False))
            & F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
            & F.exists(vector, lambda v: v != 0))
    space = F.struct(F.col(label_col).cast("string"), F.size(vector))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.coalesce(good, F.lit(False)), F.xxhash64(space)).alias("space"),
                          vector.alias("vector"))


def link_recall(vectors: DataFrame, found: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label", least: float = 0.98, sample: int = 500) -> float:
    """The share of all links of ``sample`` vectors that ``found``, a result of ``near_duplicates``, counts.

    The sample is compared with every vector.  Ids must be unique.  Without any link the share is 1.
    """
    rows = _in_spaces(vectors, id_col, vector_col, label_col).where("space is not null")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    by_space = {s: unit_vectors(pa.array([r.vector for r in drawn if r.space == s])) for s in {r.space for r in drawn}}

    def count(batches):
        for batch in batches:
            spaces = batch.column("space").to_numpy()
            links = [int((unit_vectors(batch.column("vector").filter(pa.array(spaces == s))) @ x.T >= least).sum())
                     for s, x in by_space.items() if (spaces == s).any()]
            yield pa.RecordBatch.from_arrays([pa.array([sum(links)], pa.int64())], ["n"])

    true = (rows.select("space", "vector").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0) - len(drawn)
    counted = found.where(F.col(id_col).isin([r.id for r in drawn])).agg(F.sum("n_links")).first()[0] or 0
    return counted / true if true else 1.0


def near_duplicates(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least: float = 0.98, shard: int = 1500, pivots: int = 20_000) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``.

    Vectors link when their labels are equal and their cosine is ``least`` or more.  A vector that is
    null, empty, zero or holds a null or non-finite component links with nothing, like one without a
    label; its component is its own id.  Repeated rows link with each other.  Vectors of one label must
    have one length; other lengths are kept apart.  Shards are searched in parts of about ``shard`` to three times
    as many vectors; pivots are a sample of at most about ``pivots`` vectors.  Links can be missed by the
    search, never invented; ``link_recall`` measures how many are found.
    """
    rows = _in_spaces(vectors, id_col, vector_col, label_col)
    rows = rows.withColumn("class", F.when(F.col("space").isNotNull(), F.xxhash64("space", "vector")))
    rows = materialize(spark, rows, "vectors")
    classes = materialize(spark, rows.where("class is not null").groupBy("class").agg(
        F.first("space").alias("space"), F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("id").alias("id")), "vector-classes")
    crowded = classes.groupBy("space").count().where(F.col("count") > shard)
    total = crowded.agg(F.sum("count")).first()[0] or 0
    share = min(1 / shard, pivots / max(total, 1)) * 1.5
    # A space with few pivots takes more vectors to tell how far it spreads.
    drawn = F.pmod(F.xxhash64("class"), F.lit(1 << 30)) / (1 << 30)
    spread = F.least(300 / F.col("count"), F.lit(pivots / max(total, 1)))
    centre = (classes.join(crowded, "space").where(drawn < F.greatest(F.lit(share), spread))
              .select("space", "class", "vector", (drawn < share).alias("pivot")).collect())
    by_space: dict[int, tuple[np.ndarray, np.ndarray, float]] = {}
    for own in {c.space for c in centre if c.pivot}:
        some = sorted((c for c in centre if c.space == own), key=lambda c: not c.pivot)
        sample = unit_vectors(pa.array([c.vector for c in some]))
        kept = apart(sample[: sum(c.pivot for c in some)], 2 * least ** 2 - 1)  # the cosine of twice the angle of a link
        by_space[own] = np.array([some[k]["class"] for k in kept]), sample[kept], border_width(sample, least)
    shared = spark.sparkContext.broadcast(by_space)

    def assign(batches):
        for batch in batches:
            spaces = batch.column("space").to_numpy()
            shards = [[own] for own in spaces.tolist()]
            for space in set(spaces.tolist()) & shared.value.keys():
                names, centres, width = shared.value[space]
                rows_ = np.flatnonzero(spaces == space)
                for at in range(0, len(rows_), 500):
                    some = rows_[at: at + 500]
                    for row, near in zip(some, reachable(unit_vectors(batch.column("vector").take(pa.array(some))), centres, width)):
                        shards[row] = names[near].tolist()
            yield batch.append_column("shards", pa.array(shards, pa.list_(pa.int64())))

    dealt = (classes.select("class", "space", "weight", "vector")
             .mapInArrow(assign, "class long, space long, weight long, vector array<double>, shards array<long>")
             .select("class", "space", "weight", "vector", "shards", F.explode("shards").alias("shard")))
    dealt = materialize(spark, dealt, "vector-shards")
    parts = dealt.groupBy("space", "shard").agg(F.ceil(F.count("*") / (3 * shard)).cast("int").alias("parts"))
    dealt = dealt.join(parts, ["space", "shard"]).withColumn("part", F.pmod(F.xxhash64("class", F.lit(1)), "parts").cast("int"))
    built = dealt.groupBy("space", "shard", "part").applyInArrow(_build, "class long, near array<long>")
    graph = built.groupBy("class").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    work = (dealt.join(graph, "class").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("space", "shard", "to", "shards", "class", "weight", "vector", "near",
                    (F.col("part") == F.col("to")).alias("node")))
    found = materialize(spark, work.groupBy("space", "shard", "to").applyInArrow(
        lambda table: _search(table, least), "a long, b long, links long"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected_components(spark, found.where("a <> b"), "a", "b")
    rooted = (classes.select("class", "id", "weight").join(counts, "class", "left").join(roots, F.col("class") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "class")))
    least_id = rooted.groupBy("root").agg(F.min("id").alias("component"))
    named = rooted.join(least_id, "root").select("class", "component", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    return (rows.select("id", "class").join(named, "class", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
