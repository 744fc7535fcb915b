"""Exact top-k search by inner product over a forest of M-trees.

The index is a table of pages. Vectors are hash-partitioned into trees by id, which keeps tree sizes
balanced regardless of the data, and queries are partitioned into blocks in the same way. Each
(tree, block) pair is searched in a task of bounded size that emits at most k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from kerbline.llm.batches import lengths_to_offsets, positions_within_runs
from kerbline.llm.metric_tree import NO_SCORE, BestFirstSearch, Page, bulk_load
from kerbline.session import get_target_parallelism
from kerbline.sources.scratch import materialize

_PAGE_SCHEMA = (
    "tree bigint, page bigint, leaf boolean, targets array<bigint>, vectors array<double>, "
    "lifts array<double>, parent_distances array<double>, radii array<double>"
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Multiply each ``embedding`` by ``scale`` and floor it, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, or any component is null or not finite.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    valid_embeddings = embeddings.filter(is_finite & isnotnull("vec_id"))
    return valid_embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, tree_size: int = 8192, page_size: int = 128
) -> DataFrame:
    """Build a persistable table of index pages over the output of ``quantise_embeddings``.

    Each tree holds about ``tree_size`` vectors, and each page at most ``page_size`` entries.
    """
    if page_size < 2:
        raise ValueError("a page must have room for two entries")

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        pages = bulk_load(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_size
        )
        leaf, *entries = zip(*pages)
        tree = pa.repeat(shard["tree"][0], len(pages))
        columns = [
            tree,
            np.arange(len(pages)),
            pa.array(leaf),
            *map(_to_list_array, entries),
        ]
        return pa.table(columns, ["tree", "page", *Page._fields])

    n_trees = _count_shards(vectors, tree_size)
    sharded = vectors.select("vec_id", "vector", _shard_id(n_trees).alias("tree"))
    return materialize(
        _repartition_and_group(sharded, "tree").applyInArrow(build_tree, _PAGE_SCHEMA)
    )


def top_k_inner_products(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Queries come from ``quantise_embeddings`` and never match their own id. Ties go to the smaller
    id, and a query with fewer than ``k`` candidates returns them all. Vectors of unequal length are
    zero-padded. Rows with duplicate ids count as separate candidates but as a single query. The
    result is empty if either input is empty. A score that overflows 64 bits raises an error.
    """

    def search_tree(page_table: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["vector"])
        scores = ids = np.empty((0, k), np.int64)
        if len(page_table) and len(block):
            pages = _pages(page_table.sort_by("page"))
            n_dims = pages[0].vectors.shape[1]
            vectors = np.pad(vectors, ((0, 0), (0, n_dims)))[:, :n_dims]
            result = BestFirstSearch(pages, query_ids, vectors, k).run()
            scores, ids = result.scores, result.ids
        hits = np.nonzero(scores > NO_SCORE)
        columns = [query_ids[hits[0]], ids[hits], scores[hits]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    n_trees = 1 + (index.select(F.max("tree")).first()[0] or 0)
    n_blocks = _count_shards(queries, block_size)
    replicated_index = index.withColumn("block", _explode_shard_ids(n_blocks))
    replicated_queries = queries.select(
        "vec_id",
        "vector",
        _explode_shard_ids(n_trees).alias("tree"),
        _shard_id(n_blocks).alias("block"),
    )
    cogrouped = _repartition_and_group(replicated_index, "tree", "block").cogroup(
        _repartition_and_group(replicated_queries, "tree", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_tree, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _count_shards(df: DataFrame, shard_size: int) -> int:
    return max(math.ceil(df.count() / shard_size), 1)


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_shards))


def _explode_shard_ids(n_shards: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n_shards - 1).cast("bigint")))


def _repartition_and_group(df: DataFrame, *keys: str):
    # The work is compute-heavy, so set the partition count to stop AQE coalescing by data size.
    return df.repartition(get_target_parallelism(df.sparkSession), *keys).groupBy(*keys)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(len(vectors)).repeat(lengths), positions_within_runs(lengths)] = (
        vectors.flatten()
    )
    return matrix


def _to_list_array(arrays: tuple[np.ndarray, ...]) -> pa.ListArray:
    offsets = lengths_to_offsets([array.size for array in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).ravel())


def _pages(page_table: pa.Table) -> list[Page]:
    pages = []
    for leaf, *list_fields in zip(*page_table.select(Page._fields).columns):
        targets, vectors, *other_fields = (
            entries.values.to_numpy() for entries in list_fields
        )
        pages.append(
            Page(
                leaf.as_py(), targets, vectors.reshape(len(targets), -1), *other_fields
            )
        )
    return pages
