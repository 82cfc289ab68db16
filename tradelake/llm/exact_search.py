"""Exact top-k search by integer inner product over a vector-approximation file (VA-file).

The file is a materialized table of pages. Pages are partitioned into stripes and queries into blocks, and each task
searches one stripe for one block, a page at a time. A task scans every approximation but reads few exact vectors,
and fewer still as its results improve. Only `k` rows per query and stripe are then shuffled, regardless of ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm import arrays
from tradelake.llm.approximations import PAGE_COLUMNS, VectorPage, TopKAccumulator
from tradelake.llm.documents import deduplicate_by_id, materialize_and_release_shuffles

# A block with fewer queries than this is not worth the cost of replicating a stripe.
_MIN_BLOCK_QUERIES = 64


@dataclass(frozen=True)
class ApproximationFile:
    """Materialized `pages` of `width`-dimensional vectors. Page numbers are less than `n_pages`."""

    pages: DataFrame
    n_pages: int
    width: int
    bits: int


def to_fixed_point(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `embedding` as an integer `vector` of floor(`scale` * x), clamped to the int64 range.

    Drops rows with a null id, a null vector, or a null or non-finite component. Zero and empty vectors are kept.
    Rows are deduplicated by id, and other columns are ignored regardless of their names.
    """
    typed_df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    valid_df = deduplicate_by_id(
        typed_df.filter(F.forall("embedding", lambda x: F.abs(x) < math.inf)), "vec_id"
    )
    return valid_df.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")
    )


def build_approximation_file(
    vectors: DataFrame, bits: int = 4, page_values: int = 2**19
) -> ApproximationFile:
    """Store `to_fixed_point` vectors in pages of about `page_values` components, approximated with `bits` bits each.

    Shorter vectors are zero-padded. Vectors are hash-partitioned by id, so duplicates do not skew page sizes.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    n_vectors, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max_length or 1
    n_pages = max(math.ceil(n_vectors * width / page_values), 1)

    def build_page(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        page = VectorPage.of(
            rows["vec_id"].to_numpy(),
            arrays.to_padded_matrix(rows["vector"], width),
            bits,
        )
        return page.to_row(bits).append_column("page", pa.array([key[0]]))

    partitioned = vectors.withColumn(
        "page", _hash_partition_id(n_pages)
    ).repartitionById(n_pages, "page")
    pages = partitioned.groupBy("page").applyInArrow(
        build_page, f"{PAGE_COLUMNS}, page int"
    )
    return ApproximationFile(
        materialize_and_release_shuffles(pages), n_pages, width, bits
    )


def search(
    va_file: ApproximationFile,
    queries: DataFrame,
    k: int,
    stripe_pages: int = 64,
    block_values: int = 2**20,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` must be in `to_fixed_point` format. Ties go to the lower `vec_id`, and the vector with the query's own
    id is excluded. If there are fewer than `k` vectors, all are returned, so an empty table yields no rows. Scores are
    clamped to the int64 range. Each task holds one page and about `block_values` query components in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    width = va_file.width
    bits = va_file.bits
    n_queries = queries.count()
    n_stripes = math.ceil(va_file.n_pages / stripe_pages)
    cores_per_stripe = queries.sparkSession.sparkContext.defaultParallelism // n_stripes
    n_blocks = max(
        math.ceil(n_queries * width / block_values),
        min(cores_per_stripe, n_queries // _MIN_BLOCK_QUERIES),
        1,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches, top_k = [], None
        for batch in batches:
            query_batches.append(batch.select(["vec_id", "vector"]).drop_null())
            for row in batch.filter(batch["page"].is_valid()).to_struct_array():
                if top_k is None:
                    block = pa.Table.from_batches(query_batches)
                    top_k = TopKAccumulator(
                        block["vec_id"].to_numpy(),
                        arrays.to_padded_matrix(block["vector"], width),
                        k,
                    )
                top_k.scan(VectorPage.from_row(row, bits))
        if top_k is not None:
            yield top_k.hits()

    replicated_pages = va_file.pages.withColumns(
        {"stripe": F.col("page") % n_stripes, "block": _explode_partition_ids(n_blocks)}
    )
    replicated_queries = queries.select("vec_id", "vector").withColumns(
        {
            "stripe": _explode_partition_ids(n_stripes),
            "block": _hash_partition_id(n_blocks),
        }
    )
    tiles = replicated_pages.unionByName(replicated_queries, allowMissingColumns=True)
    # Query rows have a null `page`, so they sort before the page rows in each partition.
    tiles = tiles.repartitionById(
        n_stripes * n_blocks, F.col("stripe") * n_blocks + F.col("block")
    )
    hits = tiles.sortWithinPartitions("page").mapInArrow(
        scan_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def exact_top_k(
    embeddings: DataFrame, queries: DataFrame, k: int, scale: float = 64
) -> DataFrame:
    """Build a VA-file from `embeddings` and `search` it.

    Both inputs need `vec_id` and `embedding` columns; see `to_fixed_point`.
    """
    return search(
        build_approximation_file(to_fixed_point(embeddings, scale)),
        to_fixed_point(queries, scale),
        k,
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
