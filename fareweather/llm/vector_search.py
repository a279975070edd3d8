"""Exact top-k search by integer inner product, using a pivot distance table (LAESA).

For any pivot p, the distance between q and x is at least |d(q, p) - d(x, p)|. The largest of these
lower bounds gives an upper bound on the score, since 2 * dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2.
Candidates are scored in descending order of that bound until it falls below the k-th best score.
The amount of pruning depends on how clustered the vectors are, but the result is always exact.

Queries and candidates are compared in blocks, so no task holds more than one block of each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fareweather.frames import extend, materialize, named
from fareweather.llm.texts import to_list_array

_LONG = np.iinfo(np.int64)
_INITIAL_STRIDE = 64
# Widen the bounds by this fraction of the squared norms, well above any rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotSearch:
    """Search settings. ``scale`` controls quantisation; the rest affect only runtime and memory.

    The ``pivots`` are chosen from a sample of ``pivot_sample`` vectors. All vectors are indexed.
    """

    scale: int = 1024
    pivots: int = 24
    pivot_sample: int = 2048
    query_block: int = 16_384
    candidate_block: int = 8192


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    config: PivotSearch = PivotSearch(),
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's top ``k`` candidates.

    Both inputs have (vec_id, embedding); other columns are ignored. Each component x is quantised
    to floor(scale * x). A query never matches its own id, and ties go to the smaller id. If there
    are fewer than ``k`` candidates, all are returned. Duplicate rows count once, and an id with
    multiple vectors gets its highest score. Shorter vectors are zero-padded.

    A row is dropped if its id or vector is null, or if a component is null, non-finite or overflows
    64 bits after scaling. Scores saturate at 64 bits. If either input is empty, so is the result.
    """
    candidates = _quantise_vectors(candidates, config.scale)
    sample = candidates.orderBy(xxhash64("vec_id"), "vec_id").limit(config.pivot_sample)
    pivots = choose_pivots(_to_matrix(sample.toArrow()["vector"]), config.pivots)

    def build_index(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
        schema = "vec_id long, vector array<long>, distances array<double>"
        indexed = materialize(
            vectors.mapInArrow(partial(_with_distances, pivots), schema)
        )
        return indexed, max(math.ceil(indexed.count() / block_size), 1)

    query_index, num_query_blocks = build_index(
        _quantise_vectors(queries, config.scale), config.query_block
    )
    candidate_index, num_candidate_blocks = build_index(
        candidates, config.candidate_block
    )
    query_index = extend(
        query_index,
        across=_all_blocks_expr(num_candidate_blocks),
        down=_hash_block_expr(num_query_blocks),
    )
    candidate_index = extend(
        candidate_index,
        across=_hash_block_expr(num_candidate_blocks),
        down=_all_blocks_expr(num_query_blocks),
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    block_pairs = query_index.groupBy("down", "across").cogroup(
        candidate_index.groupBy("down", "across")
    )
    matches = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    top_k = extend(matches, rank=rank_expr).filter(f"rank <= {k}")
    return top_k.select("query_id", "rank", "vec_id", "score")


def choose_pivots(vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((1, vectors.shape[1]))
    min_distances = np.full(len(vectors), np.inf)
    while len(pivots) < min(num_pivots, len(vectors) + 1):
        min_distances = np.minimum(
            min_distances, compute_pivot_distances(vectors, pivots[-1:])[:, 0]
        )
        pivots = np.vstack([pivots, vectors[min_distances.argmax()]])
    return pivots


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every vector to every pivot."""
    width = max(vectors.shape[1], pivots.shape[1])
    points = _pad_matrix(vectors, width).astype(float)
    return np.column_stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in _pad_matrix(pivots, width)]
    )


class PivotTable:
    """Pivot distance index for a block of candidates. ``evaluated`` counts the scores computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self.evaluated = 0
        self._ids, self._vectors = ids, vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = np.square(vectors, dtype=float).sum(axis=1)

    def best(
        self, query_id: int, vector: np.ndarray, distances: np.ndarray, k: int
    ) -> dict[int, int]:
        """Return the top ``k`` scores keyed by id, highest first, excluding ``query_id``."""
        distance_bounds = np.zeros(len(self._ids))
        for candidate_distances, query_distance in zip(self._by_pivot, distances):
            np.maximum(
                distance_bounds,
                np.abs(candidate_distances - query_distance),
                out=distance_bounds,
            )
        sum_squares = self._squares + np.square(vector, dtype=float).sum()
        score_bounds = np.maximum(
            (sum_squares * (1 + _TOLERANCE) - distance_bounds**2) / 2, _LONG.min
        )
        may_overflow = sum_squares.max() >= _LONG.max
        pending = np.argsort(-score_bounds)
        pending = pending[self._ids[pending] != query_id]

        top_k = {}
        kth_score = _LONG.min
        stride = max(_INITIAL_STRIDE, k)
        while len(pending := pending[score_bounds[pending] >= kth_score]):
            row_indices = pending[:stride]
            pending = pending[stride:]
            stride = 2 * stride
            scores = self._scores(row_indices, vector, may_overflow)
            meets_cutoff = scores >= kth_score
            for vec_id, score in zip(
                self._ids[row_indices[meets_cutoff]].tolist(),
                scores[meets_cutoff].tolist(),
            ):
                top_k[vec_id] = max(score, top_k.get(vec_id, score))
            top_k = dict(
                sorted(top_k.items(), key=lambda item: (-item[1], item[0]))[:k]
            )
            if len(top_k) == k:
                kth_score = min(top_k.values())
        return top_k

    def _scores(
        self, row_indices: np.ndarray, vector: np.ndarray, may_overflow: bool
    ) -> np.ndarray:
        self.evaluated += len(row_indices)
        if not may_overflow:
            return self._vectors[row_indices] @ vector
        exact_scores = self._vectors[row_indices].astype(object) @ vector.astype(object)
        return np.clip(exact_scores, _LONG.min, _LONG.max).astype(np.int64)


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    is_valid = f"forall(embedding, x -> coalesce(abs({scale} * double(x)) < pow(2, 63), false))"
    return vectors.filter(f"vec_id IS NOT NULL AND {is_valid}").select(
        named(
            vec_id="bigint(vec_id)",
            vector=f"transform(embedding, x -> floor({scale} * double(x)))",
        )
    )


def _hash_block_expr(num_blocks: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_blocks}))"


def _all_blocks_expr(num_blocks: int) -> str:
    return f"explode(sequence(0, {num_blocks - 1}))"


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding shorter rows."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_matrix(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _with_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = compute_pivot_distances(_to_matrix(batch["vector"]), pivots).ravel()
        distance_lists = to_list_array(distances, np.full(len(batch), len(pivots)))
        yield batch.append_column("distances", distance_lists)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in one block. Rows with the same id share a block."""
    pair_scores: dict[tuple[int, int], int] = {}
    if len(queries) and len(candidates):
        query_matrix = _to_matrix(queries["vector"])
        candidate_matrix = _to_matrix(candidates["vector"])
        width = max(query_matrix.shape[1], candidate_matrix.shape[1])
        ids = candidates["vec_id"].to_numpy()
        distances = _to_matrix(candidates["distances"])
        index = PivotTable(ids, _pad_matrix(candidate_matrix, width), distances)
        for query_id, vector, query_distances in zip(
            queries["vec_id"].to_pylist(),
            _pad_matrix(query_matrix, width),
            _to_matrix(queries["distances"]),
        ):
            for vec_id, score in index.best(
                query_id, vector, query_distances, k
            ).items():
                pair_scores[query_id, vec_id] = max(
                    score, pair_scores.get((query_id, vec_id), score)
                )
    rows = np.array(
        [(*pair, score) for pair, score in pair_scores.items()], np.int64
    ).reshape(-1, 3)
    return pa.table(list(rows.T), ["query_id", "vec_id", "score"])
