"""Nearest vectors through balanced lists.

A bounded sample is halved again and again into equally full clusters, whose
centroids stay in memory. Every vector stands in the list of its nearest
cluster. A query reads all lists whose centroid is not much farther than the
nearest. How much is measured: some queries are compared with every vector,
and the lists must hold nearly all they find. Neighbouring lists lie together
in blocks of bounded size, long ones in several. A query is sent once to each
block it reads, so that no task holds more than one block and one share of
the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import read_table, stored

#: The clusters are found on at most this many vectors; every vector is indexed.
FIT_ROWS = 40_000
LIST_ROWS = 400
MAX_LISTS = 4096
#: A block of vectors takes about this many bytes at most, and a share of the queries too.
BLOCK_BYTES = 48 << 20
#: Smaller tables are still cut into about this many blocks, so that all cores have work.
BLOCKS = 64
#: The lists read must hold this share of the true neighbours of so many trial queries.
RECALL, TRIALS = 0.999, 200
VECTORS_AT_ONCE = 500
QUERIES_AT_ONCE = 32
ROWS_AT_ONCE = 20_000


def _balanced(points: np.ndarray, size: float) -> list[np.ndarray]:
    """Centroids of equally full clusters of at most ``size`` points."""
    if len(points) <= max(size, 1):
        return [points.mean(axis=0)]
    ends = np.array([points[0], points[((points - points[0]) ** 2).sum(axis=1).argmax()]])
    for _ in range(6):
        side = ((points[:, None] - ends) ** 2).sum(axis=2).argmin(axis=1)
        if not 0 < side.sum() < len(side):
            break
        ends = np.array([points[side == 0].mean(axis=0), points[side == 1].mean(axis=0)])
    order = np.argsort(points @ (ends[1] - ends[0]), kind="stable")
    return _balanced(points[order[:len(order) // 2]], size) + _balanced(points[order[len(order) // 2:]], size)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every vector to every point."""
    squares = (vectors ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * (vectors @ points.T)
    return np.sqrt(np.maximum(squares, 0))


def _needed_ratios(query: np.ndarray, near: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The smallest ratio at which the query reads the list of each of its ``near`` vectors."""
    far = _distances(query[None], centroids)[0]
    return far[_distances(near, centroids).argmin(axis=1)] / max(far.min(), 1e-9)


def _blocks(lengths: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of about ``rows`` vectors: the first list of each, and the list after its last."""
    starts, ends, held = [], [], rows + 1
    for at, length in enumerate(lengths):
        parts = max(1, -(-int(length) // rows))
        if parts > 1 or held + length > rows:
            starts += [at] * parts
            ends += [at + 1] * parts
            held = length if parts == 1 else rows + 1
        else:
            ends[-1] = at + 1
            held += length
    return np.array(starts), np.array(ends)


def _matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, dimensions)


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _listed(rows: DataFrame, centroids, dimensions: int) -> DataFrame:
    """Every row with the list of its ``_vector``, that of the nearest centroid."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), VECTORS_AT_ONCE):
                batch = whole.slice(at, VECTORS_AT_ONCE)
                lists = _distances(_matrix(batch.column("_vector"), dimensions), centroids.value).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists.astype(np.int32))], [*batch.schema.names, "_list"])

    return rows.mapInArrow(place, T.StructType([*rows.schema, T.StructField("_list", T.IntegerType())]))


def _readers(points: DataFrame, centroids, ratio: float, starts: np.ndarray, ends: np.ndarray, dimensions: int) -> DataFrame:
    """A row for each block that a query reads: one with a list up to ``ratio`` times as far as the nearest."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), VECTORS_AT_ONCE):
                batch = whole.slice(at, VECTORS_AT_ONCE)
                far = _distances(_matrix(batch.column("_vector"), dimensions), centroids.value)
                read = np.pad((far <= ratio * far.min(axis=1, keepdims=True) + 1e-12).cumsum(axis=1), ((0, 0), (1, 0)))
                row, block = np.nonzero(read[:, ends] > read[:, starts])
                for i in range(0, len(row), ROWS_AT_ONCE):
                    taken = batch.take(pa.array(row[i:i + ROWS_AT_ONCE]))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(block[i:i + ROWS_AT_ONCE].astype(np.int32))],
                                                     [*batch.schema.names, "_block"])

    return points.mapInArrow(post, T.StructType([*points.schema, T.StructField("_block", T.IntegerType())]))


def _reading_ratio(vectors: DataFrame, asked: DataFrame, centroids, k: int, dimensions: int) -> float:
    """The ratio up to which queries must read lists, from the true neighbours of some of them."""
    trials = _matrix(asked.orderBy(F.xxhash64("_vector")).limit(TRIALS).select("_vector").toArrow()["_vector"], dimensions)
    if not len(trials):
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast(trials)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        far, near = np.zeros((len(queries), 0)), np.zeros((len(queries), 0, dimensions))
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                table = _matrix(whole.slice(at, ROWS_AT_ONCE).column("_vector"), dimensions)
                found = _distances(queries, table)
                best = np.argpartition(found, min(k, len(table) - 1), axis=1)[:, :k + 1]
                far = np.concatenate([far, np.take_along_axis(found, best, axis=1)], axis=1)
                near = np.concatenate([near, table[best]], axis=1)
                best = np.argsort(far, axis=1)[:, :k + 1]
                far, near = np.take_along_axis(far, best, axis=1), np.take_along_axis(near, best[:, :, None], axis=1)
        if far.shape[1]:
            needed = np.concatenate([_needed_ratios(q, n, centroids.value) for q, n in zip(queries, near)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries)), far.shape[1])), pa.array(far.ravel()), pa.array(needed)], ["trial", "far", "needed"])

    nearest_first = Window.partitionBy("trial").orderBy("far")
    found = (vectors.select("_vector").mapInArrow(compare, "trial long, far double, needed double")
             .withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k + 1).select("far", "needed").toArrow())
    # A query that is in the table always finds itself, which says nothing about the others.
    needed = found["needed"].to_numpy()[found["far"].to_numpy() > 1e-6]
    return max(1.0, float(np.quantile(needed, RECALL, method="higher"))) if len(needed) else 1.0


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str, vector: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each query, without the query's own id.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the Euclidean
    distance; ties go to the smaller id. Vectors that are null, all zero, hold
    a null or non-finite component, or have another length than most take no
    part, neither do null ids. Both tables hold the two named columns.
    """
    spark = vectors.sparkSession
    session_rows = vectors.where(F.col(id_column).isNotNull() & _usable(F.col(vector))).select(
        F.col(id_column).alias("_id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("_vector"))
    shape = session_rows.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"query_id {dict(vectors.dtypes)[id_column]}, rank int, {id_column} {dict(vectors.dtypes)[id_column]}, score double"
    if shape is None:
        return spark.createDataFrame([], result)
    dimensions = shape["n"]
    # No query needs more than its k nearest besides itself, so of equal vectors the k + 1 smallest ids are enough.
    equal = Window.partitionBy("_vector").orderBy("_id")
    kept = stored(session_rows.where(F.size("_vector") == dimensions).distinct().withColumn("_n", F.row_number().over(equal))
                  .where(F.col("_n") <= k + 1).drop("_n"), "vectors")
    rows = kept.count()
    sample = kept.orderBy(F.xxhash64("_vector"), "_id").limit(FIT_ROWS).select("_vector").toArrow()["_vector"]
    size = len(sample) / int(np.clip(rows // LIST_ROWS, 1, MAX_LISTS))
    centroids = spark.sparkContext.broadcast(np.array(_balanced(_matrix(sample, dimensions), size)))

    listed = stored(_listed(kept, centroids, dimensions), "lists")
    lengths = np.zeros(len(centroids.value), np.int64)
    for at, length in listed.groupBy("_list").count().collect():
        lengths[at] = length
    most = max(1, BLOCK_BYTES // (8 * dimensions))
    starts, ends = _blocks(lengths, min(most, max(LIST_ROWS, rows // BLOCKS)))
    asked = (queries.where(F.col(id_column).isNotNull() & _usable(F.col(vector)) & (F.size(vector) == dimensions))
             .select(F.col(id_column).alias("query_id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("_vector")))
    points = stored(asked.select("_vector").distinct().withColumn("_query", F.monotonically_increasing_id()), "queries")
    shares = F.lit(max(1, -(-points.count() // most)))
    ratio = _reading_ratio(kept, points, centroids, k, dimensions)
    reading = (_readers(points, centroids, ratio, starts, ends, dimensions)
               .withColumn("_share", F.pmod(F.xxhash64("_query"), shares).cast("int")))
    every = np.arange(len(lengths))
    first, last = np.searchsorted(ends, every, side="right"), np.searchsorted(starts, every, side="right") - 1
    first_block, parts = F.get(F.lit(first), F.col("_list")), F.get(F.lit(last - first + 1), F.col("_list"))
    blocks = (listed.withColumn("_block", (first_block + F.pmod(F.xxhash64("_id"), parts)).cast("int")).drop("_list")
              .withColumn("_share", F.explode(F.sequence(F.lit(0), (shares - 1).cast("int")))))

    def compare(own: pa.Table, candidates: pa.Table) -> pa.Table:
        asking, table = _matrix(own["_vector"], dimensions), _matrix(candidates["_vector"], dimensions)
        norms = (table ** 2).sum(axis=1)
        ids = candidates["_id"].to_numpy()
        place, found, score = [np.zeros(0, np.int64)], [ids[:0]], [np.zeros(0)]
        # The smallest of each run of rows: as many rows as runs are no farther than the last of these taken.
        runs = np.arange(0, len(ids), max(1, len(ids) // (64 * (k + 1))))
        for at in range(0, len(asking) if len(ids) else 0, QUERIES_AT_ONCE):
            q = asking[at:at + QUERIES_AT_ONCE]
            # Products rank the block quickly; rows within their rounding error of the last place are measured exactly.
            rough = norms - 2 * (q @ table.T)
            nth = min(k, len(runs) - 1)
            last = np.partition(np.minimum.reduceat(rough, runs, axis=1), nth, axis=1)[:, nth]
            row, near = np.nonzero(~(rough > (last + 1e-12 * dimensions * (norms.max() + (q ** 2).sum(axis=1)))[:, None]))
            far = np.sqrt(((table[near] - q[row]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], far, row))
            best = order[np.arange(len(row)) - np.searchsorted(row, row) <= k]
            place.append(at + row[best])
            found.append(ids[near[best]])
            score.append(far[best])
        return pa.table({"_query": own["_query"].take(pa.array(np.concatenate(place))), "_id": np.concatenate(found),
                         "score": np.concatenate(score)})

    near = (reading.groupBy("_block", "_share").cogroup(blocks.groupBy("_block", "_share"))
            .applyInArrow(compare, T.StructType([points.schema["_query"], kept.schema["_id"], T.StructField("score", T.DoubleType())])))
    ranked = Window.partitionBy("query_id").orderBy("score", "_id")
    return (asked.distinct().join(points, "_vector").join(near, "_query").where("query_id != _id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_id").alias(id_column), "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")
