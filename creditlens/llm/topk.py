"""Exact top-k inner-product search over an impact-ordered index, read score-at-a-time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
#: Vectors in one piece of the index, and queries answered by a piece in one task.
INDEX_ROWS = 8192
QUERY_ROWS = 4096
#: Queries whose partial scores are held at once.
TOGETHER = 256
#: Reading stops once this many vectors can still be among a query's best.
FEW = 64


def scaled(vector: Column, factor: int = 256) -> Column:
    """Integer components floor(factor * x); null if the vector or a component is null or not finite."""
    clean = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(clean, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def impact_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings of integer vectors grouped by impact, highest first.

    The impact of a posting is its component's bit length.  A segment holds the postings of one
    impact for all dimensions, and the length of what every vector has left after it.
    """
    impact = np.ceil(np.log2(np.abs(vectors) + 1)).astype(int)
    rest = (vectors.astype(np.float64) ** 2).sum(1)
    segments = []
    for level in range(impact.max(initial=0), 0, -1):
        postings = np.where(impact == level, vectors, 0).astype(np.float64)
        rest = rest - (postings**2).sum(1)
        segments.append((postings, np.sqrt(np.maximum(rest, 0))))
    return segments


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int = K) -> pd.DataFrame:
    """The k best vectors of one index piece for each query, its own row left out; ties go to smaller ids.

    Segments are added in order of impact.  What is still unread can change a score by at most the
    product of the lengths of the query and of the vector's rest.  A vector is given up only when even
    so it stays below k others; the vectors left when reading stops are scored exactly.
    """
    segments, found = impact_segments(vectors), []
    for at in range(0, len(queries), TOGETHER):
        q, own = queries[at : at + TOGETHER].astype(np.float64), query_ids[at : at + TOGETHER, None] == ids
        length = np.sqrt((q**2).sum(1))[:, None]
        partial, possible = np.zeros((len(q), len(vectors))), ~own
        for postings, rest in segments:
            partial += q @ postings.T
            slack = length * rest * (1 + 1e-9) + 1e-6
            if len(vectors) > k:
                floor = np.partition(np.where(own, -np.inf, partial - slack), -k, axis=1)[:, -k, None]
                possible = ~own & (partial + slack >= floor)
            if possible.sum(1).max() <= FEW:
                break
        for row, members in enumerate(possible):
            member = np.flatnonzero(members)
            exact = vectors[member] @ queries[at + row]
            order = np.lexsort((ids[member], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[at + row], "vec_id": ids[member][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def search(index: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """Exact ``k`` best rows of ``index`` for each row of ``queries``, by inner product.

    Both tables have ``vec_id`` (BIGINT) and ``vector`` (integer array of one length).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a query never finds its own id.  Ids
    that repeat are searched once, null ids and null vectors not at all, and an empty side gives an
    empty result.

    Index pieces meet query groups pairwise, each pair in its own task with bounded memory, and each
    pair returns k rows a query.  Pieces are cut by a hash, so like vectors spread evenly.
    """
    def pieces(table: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        usable = table.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
        n = max(1, -(-usable.count() // rows))
        return usable.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), n

    (left, n_left), (right, n_right) = pieces(index, INDEX_ROWS, "piece"), pieces(queries, QUERY_ROWS, "group")
    left = left.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))))
    right = right.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))))

    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows, asked = rows.drop_duplicates("vec_id"), asked.drop_duplicates("vec_id")
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best(np.stack(asked["vector"]).astype(np.int64), asked["vec_id"].to_numpy(),
                    np.stack(rows["vector"]).astype(np.int64), rows["vec_id"].to_numpy(), k)

    found = left.groupBy("piece", "group").cogroup(right.groupBy("piece", "group")).applyInPandas(
        run, "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search job: the five best matches among all embeddings for every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return search(vectors, vectors.where("vec_id % 50 = 0"))
