"""Near-duplicate embeddings by inverted lists and product-quantised residuals.

A coarse codebook deals unit vectors to inverted lists; the residual to the list's centre is
stored as one code per subspace. A query is compared with the codes of a list through a table
of its distances to all codewords. Both steps use distance bounds instead of guesses: a list is
probed if a vector within reach of the query can lie on its side of the border, and a code is
kept unless its stored error rules the vector out. Survivors are compared by exact cosine. A
codebook fitted on a sample therefore changes the speed of the search, never its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.tables import stored
from marquee.session import read_table

# Vectors the codebooks are fitted on, at most, and the rows aimed at for one list.
SAMPLE, PER_LIST, MAX_LISTS = 20_000, 500, 4096
SUBSPACES, CODEWORDS = 8, 64
# Index vectors and queries that meet in one task.
BLOCK = 2000
SLACK = 1e-5


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means with a fixed start, so that a repeated run gives the same codebook."""
    rng = np.random.default_rng(7)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        at = _nearest(x, centres)
        n = np.bincount(at, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


class Codebook:
    def __init__(self, sample: np.ndarray, lists: int):
        dim = sample.shape[1]
        self.coarse = _centres(sample, lists)
        rest = sample - self.coarse[_nearest(sample, self.coarse)]
        self.cuts = [c for c in np.array_split(np.arange(dim), min(SUBSPACES, dim)) if c.size]
        self.words = [_centres(rest[:, c], CODEWORDS) for c in self.cuts]

    def index(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of every unit vector."""
        at = _nearest(x, self.coarse)
        rest = x - self.coarse[at]
        codes = np.stack([_nearest(rest[:, c], w) for c, w in zip(self.cuts, self.words)], 1).astype(np.uint8)
        gap = sum(((rest[:, c] - w[codes[:, s]])**2).sum(1) for s, (c, w) in enumerate(zip(self.cuts, self.words)))
        return at, codes, np.sqrt(gap)

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach`` of each query (queries x lists)."""
        norms = (self.coarse**2).sum(1)
        far = (x**2).sum(1)[:, None] + norms - 2 * x @ self.coarse.T
        first = far.argmin(1)
        apart = np.sqrt(np.maximum(0, norms[first][:, None] + norms - 2 * self.coarse[first] @ self.coarse.T))
        return far - far.min(1)[:, None] <= 2 * apart * (reach + SLACK) + SLACK

    def distances(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances from the queries to the decoded vectors of list ``at``, by table lookup."""
        rest = queries - self.coarse[at]
        total = np.zeros((len(queries), len(codes)))
        for s, (c, w) in enumerate(zip(self.cuts, self.words)):
            table = (rest[:, c]**2).sum(1)[:, None] + (w**2).sum(1) - 2 * rest[:, c] @ w.T
            total += table[:, codes[:, s]]
        return np.sqrt(np.maximum(0, total))


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def near_vectors(df: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``df``: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and their cosine in double precision
    reaches ``threshold``. Null labels, and vectors that are null, empty, zero or hold a null or
    non-finite number, link with nothing. Vectors of different lengths are never compared.
    Equal vectors of one label are searched once and counted as often as they occur. A list that
    is long for one task is searched in blocks.
    """
    spark = df.sparkSession
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.col(label_col).alias("label"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull()
    # -0.0 and 0.0 are equal numbers with different bits.
    content = F.sha2(F.concat_ws(",", F.transform("vector", lambda v: (v + 0.0).cast("string"))), 256)
    keyed = stored(rows.where(usable).select("id", "label", content.alias("content"), "vector"), "vectors")
    classes = keyed.groupBy("label", "content").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(classes, "vector_classes")
    distinct = keyed.join(classes.withColumnRenamed("rep", "id"), ["id", "label", "content"]).dropDuplicates(["id"])
    distinct = stored(distinct.select("id", "label", "copies", "vector", F.size("vector").alias("dim")), "distinct_vectors")

    found = None
    reach = float(np.sqrt(2 - 2 * threshold))
    for dim, n in distinct.groupBy("dim").count().collect():
        same = distinct.where(F.col("dim") == dim)
        sample = same.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
        sample = np.stack(sample)
        sample /= np.abs(sample).max(axis=1, keepdims=True)
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        book = spark.sparkContext.broadcast(Codebook(sample, min(MAX_LISTS, 1 + n // PER_LIST)))
        part = _links(same, book, threshold, reach)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "id long, links long, other long")
    found = stored(found, "vector_links")
    direct = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null"), "id", "other").withColumnRenamed("node", "rep")

    members = (
        keyed.select("id", "label", "content").join(classes, ["label", "content"])
        .join(direct.withColumnRenamed("id", "rep"), "rep", "left").join(groups, "rep", "left")
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "rep").alias("component_id")).dropDuplicates(["id"]))
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(members, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(distinct: DataFrame, book, threshold: float, reach: float) -> DataFrame:
    """For every vector its links (copies of others counted) and a spanning set of linked ids.

    Each row says how many links a vector has within one block, with one linked id; further rows
    name one vector for each class that linking within the block leaves connected through it.
    """
    def deal(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                x = _unit(_vectors(part.column("vector")))
                at, codes, error = book.value.index(x)
                q, lists = np.nonzero(book.value.probes(x, reach))
                rows = np.concatenate([np.arange(len(x)), q])
                is_query = np.repeat([False, True], [len(x), len(q)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), part.column("label").take(pa.array(rows)),
                     part.column("copies").take(pa.array(rows)), pa.array(np.concatenate([at, lists]).astype(np.int32)),
                     pa.array(is_query), pa.array([x[r].tobytes() for r in rows], pa.binary()),
                     pa.array([codes[r].tobytes() if not z else None for r, z in zip(rows, is_query)], pa.binary()),
                     pa.array(error[rows])],
                    names=["id", "label", "copies", "list", "is_query", "unit", "codes", "error"])

    label = distinct.schema["label"].dataType.simpleString()
    dealt = stored(distinct.select("id", "label", "copies", "vector").mapInArrow(
        deal, f"id long, label {label}, copies long, list int, is_query boolean, unit binary, codes binary, error double"),
        "inverted_lists")

    sizes = dealt.groupBy("label", "list").agg(
        F.ceil(F.count(F.when(~F.col("is_query"), 1)) / BLOCK).cast("int").alias("index_blocks"),
        F.ceil(F.count(F.when(F.col("is_query"), 1)) / BLOCK).cast("int").alias("query_blocks"))
    spread = lambda n: F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int"))
    i, q = F.col("index_blocks"), F.col("query_blocks")
    cells = (
        dealt.join(sizes, ["label", "list"]).where("index_blocks > 0 and query_blocks > 0")
        .withColumn("i", F.explode(F.when(F.col("is_query"), spread(i)).otherwise(own(i))))
        .withColumn("q", F.explode(F.when(F.col("is_query"), own(q)).otherwise(spread(q)))))

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids, copies, error = (table.column(c).to_numpy() for c in ("id", "copies", "error"))
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
        stock, queries, at = np.flatnonzero(~is_query), np.flatnonzero(is_query), table.column("list")[0].as_py()
        out = []
        if stock.size and queries.size:
            codes = np.frombuffer(b"".join(table.column("codes").take(pa.array(stock)).to_pylist()), np.uint8)
            codes = codes.reshape(stock.size, -1)
            head: dict[int, int] = {}

            def root(v: int) -> int:
                while head.setdefault(v, v) != v:
                    head[v] = v = head[head[v]]
                return v

            close = book.value.distances(unit[queries], at, codes) <= reach + error[stock] + SLACK
            close &= ids[stock] != ids[queries][:, None]
            for row in np.flatnonzero(close.any(axis=1)):
                k, near = queries[row], stock[close[row]]
                near = near[unit[near] @ unit[k] >= threshold]
                if not near.size:
                    continue
                links, me = int(copies[near].sum()), int(ids[k])
                for other in ids[near].tolist():
                    a, b = root(me), root(other)
                    if a != b:
                        head[max(a, b)] = min(a, b)
                        out.append((me, links, other))
                        links = 0
                if links:
                    out.append((me, links, None))
        me, links, other = zip(*out) if out else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in (me, links, other)], names=["id", "links", "other"])

    return cells.groupBy("label", "list", "i", "q").applyInArrow(search, "id long, links long, other long")


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return near_vectors(read_table(spark, base, "embeddings", ["vec_id", "embedding", "label"]))
