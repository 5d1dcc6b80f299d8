"""Find near-duplicate embeddings with multi-pass sorted random-projection LSH.

Each pass hashes every vector to the signs of 62 random projections and sorts by that signature, so
similar vectors tend to be adjacent. Two vectors are a *candidate pair* in a pass if their ranks are
at most a window apart or their signatures share a prefix. The prefix rule avoids missing links in
clusters larger than the window, and gives a recall bound that holds for any data. Candidate pairs
are verified by cosine similarity.

A task compares one tile (two window-sized blocks) and counts a pair only in the first pass where it
is a candidate. Passes can therefore be unioned without materializing the pairs: tasks emit only
link counts and star edges that span each component.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from msgflow.llm import arrays
from msgflow.llm.components import connected_components, build_star_edges
from msgflow.llm.tasks import arrow_function, map_groups
from msgflow.operators.joins import (
    join_spread,
    prevent_broadcast,
    with_group_aggregates,
)
from msgflow.operators.ordered import with_row_index
from msgflow.sources.paths import scratch_folder, stored

MIN_COSINE = 0.98
WINDOW = 256
TARGET_RECALL = 0.999

_CODE_BITS = 62

# Extra prefix bits beyond those needed to split uniform data into window-sized buckets.
_SPARE_BITS = 6

_GROUP_COLUMNS = ["label", "dimensions"]


def plan_passes(
    num_rows: int, min_cosine: float, window: int, recall: float
) -> tuple[int, int]:
    """Return the prefix length and number of passes needed for ``num_rows`` comparable rows."""
    prefix_bits = min((num_rows // window).bit_length() + _SPARE_BITS, _CODE_BITS)
    miss_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    return prefix_bits, math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lsh_signatures(num_passes: int) -> Column:
    """Return one signature per pass, packing the vector's projection signs into an integer."""

    def project(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        signatures = np.empty((len(dims), num_passes), np.int64)
        for dim in np.unique(dims):
            vectors = _normalize_vectors(embeddings.filter(dims == dim))
            for pass_idx in range(num_passes):
                planes = np.random.default_rng(pass_idx).standard_normal(
                    (dim, _CODE_BITS)
                )
                signatures[dims == dim, pass_idx] = (vectors @ planes > 0) @ (
                    1 << np.arange(_CODE_BITS)
                )
        return arrays.to_list_array(
            signatures.ravel(), np.arange(len(dims) + 1) * num_passes
        )

    return arrow_function(project, "array<long>")("embedding")


def _assign_blocks(
    vectors: DataFrame, num_passes: int, prefix_bits: int, window: int, scratch: str
) -> DataFrame:
    """Add ``seats``: the vector's rank, signature prefix and that prefix's block range per pass."""
    signatures = vectors.select(
        "vec_id", *_GROUP_COLUMNS, _lsh_signatures(num_passes).alias("codes")
    )
    entries = stored(signatures, scratch).select(
        "vec_id", *_GROUP_COLUMNS, posexplode("codes")
    )
    order = ["pass", *_GROUP_COLUMNS, "code", "vec_id"]
    entries = entries.withColumnsRenamed({"pos": "pass", "col": "code"})
    ranked = with_row_index(
        entries, "rank", keys=[], order=order, scratch=f"{scratch}/sorted"
    )
    ranked = ranked.withColumn("prefix", shiftright("code", _CODE_BITS - prefix_bits))

    block = floor(col("rank") / window)
    bounds = [F.min(block).alias("first"), F.max(block).alias("last")]
    assignment = struct("pass", "rank", "prefix", "first", "last")
    assignments = (
        with_group_aggregates(
            ranked, ["pass", *_GROUP_COLUMNS, "prefix"], bounds, spread=["vec_id"]
        )
        .groupBy("vec_id")
        .agg(sort_array(collect_list(assignment)).alias("seats"))
    )
    return vectors.join(prevent_broadcast(assignments), "vec_id")


def _assign_tiles(blocks_df: DataFrame, pass_idx: int, window: int) -> DataFrame:
    """Replicate each vector for every block pair (``low``, ``high``) in which it is compared."""
    assignment = col("seats")[pass_idx]
    history = F.slice("seats", 1, pass_idx + 1)
    block = floor(assignment["rank"] / window)
    block_range = sequence(
        least(assignment["first"], block - 1), greatest(assignment["last"], block + 1)
    )
    return (
        blocks_df.withColumns({"ranks": history["rank"], "prefixes": history["prefix"]})
        .withColumn("other", explode(array_remove(block_range, block)))
        .withColumns({"low": least(block, "other"), "high": greatest(block, "other")})
        .drop("seats", "other")
    )


def _compare_tiles(
    blocks_df: DataFrame, pass_idx: int, min_cosine: float, window: int
) -> DataFrame:
    """Return the new link count and local component ``root`` of each linked ``node`` per tile."""

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        ranks, prefixes = (
            pc.list_flatten(tile[name]).to_numpy().reshape(len(ids), -1).T
            for name in ("ranks", "prefixes")
        )
        low, high = (tile[name][0].as_py() for name in ("low", "high"))
        vectors = _normalize_vectors(tile["embedding"])
        rank = ranks[pass_idx]
        low_rows = (rank // window == low).nonzero()[0]
        left, right = (vectors[low_rows] @ vectors.T >= min_cosine).nonzero()
        left = low_rows[left]
        # Pairs within a block are counted in the tile that it shares with the next block.
        keep_mask = (
            rank[right] > rank[left]
            if high == low + 1
            else rank[right] // window == high
        )
        for i in range(pass_idx + 1):
            left, right = left[keep_mask], right[keep_mask]
            is_candidate = np.abs(ranks[i][left] - ranks[i][right]) <= window
            is_candidate |= prefixes[i][left] == prefixes[i][right]
            keep_mask = is_candidate if i == pass_idx else ~is_candidate
        left, right = left[keep_mask], right[keep_mask]

        links = np.zeros(len(ids), np.int64)
        np.add.at(links, np.append(left, right), np.append(copies[right], copies[left]))
        counts = pa.table({"node": ids, "links": links}).filter(links > 0)
        star_edges = pa.table(build_star_edges(ids[left], ids[right]))
        return pa.concat_tables([counts, star_edges], promote_options="default")

    tiles = _assign_tiles(blocks_df, pass_idx, window)
    return map_groups(
        tiles,
        [*_GROUP_COLUMNS, "low", "high"],
        compare,
        "node long, links long, root long",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    window: int = WINDOW,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``
    is at least ``min_cosine`` in double precision. Pairs below the threshold are never linked, and
    each pair above it is found with probability at least ``recall``. ``component_id`` is the
    smallest id in the connected component, and that vector is kept.

    A vector has no links if its label is null, or if it is null, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows are deduplicated by id,
    keeping the greatest (``label``, ``embedding``). Each row with a null id is returned unlinked
    and kept, with a null ``component_id``. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "the cosine must be above 0 and at most 1, the recall between 0 and 1"
        )
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    max_row = F.max(struct("label", "embedding")).alias("row")
    deduped_df = embeddings.where(isnotnull("vec_id")).groupBy("vec_id").agg(max_row)

    with scratch_folder(embeddings.sparkSession, "embeddings") as scratch:
        # Compare one representative per group of identical vectors, weighted by the group size.
        aggs = [F.min("vec_id").alias("node"), count("*").alias("copies")]
        valid_df = deduped_df.select("vec_id", "row.*").where(is_valid)
        members = with_group_aggregates(
            valid_df, ["label", "embedding"], aggs, spread=["vec_id"]
        )
        members = stored(members.withColumn("dimensions", size(vector)), scratch)
        distinct = members.where(col("vec_id") == col("node")).drop("node")

        max_group_size = (
            distinct.groupBy(*_GROUP_COLUMNS).count().agg(F.max("count")).first()[0]
            or 0
        )
        prefix_bits, num_passes = plan_passes(
            max_group_size, min_cosine, window, recall
        )
        with scratch_folder(embeddings.sparkSession, "ranks") as ranks_dir:
            blocks_df = stored(
                _assign_blocks(distinct, num_passes, prefix_bits, window, ranks_dir),
                scratch,
            )
        # Each pass shuffles two copies of every vector, so materialize one pass at a time.
        pass_dfs = (
            stored(_compare_tiles(blocks_df, i, min_cosine, window), scratch)
            for i in range(num_passes)
        )
        matches = reduce(DataFrame.union, pass_dfs)
        roots = connected_components(matches.select("node", "root").dropna(), scratch)
        nodes = (
            matches.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )

        node_mapping = members.select("vec_id", "node", "copies")
        linked = join_spread(
            node_mapping, nodes, ["node"], spread=["vec_id"], how="left"
        )
        results = deduped_df.join(linked, "vec_id", "left").unionByName(
            embeddings.where(isnull("vec_id")).select("vec_id"),
            allowMissingColumns=True,
        )
        n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        component_id = coalesce("root", "node", "vec_id")
        return stored(
            results.select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )
