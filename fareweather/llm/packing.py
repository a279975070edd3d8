"""Packing of document chunks (pieces) into training sequences with as little padding as possible.

Spark computes a histogram of piece lengths, the planner combines lengths that fill a sequence
exactly, and each piece is assigned a slot by its rank among pieces of the same length. Packing is
global, so pieces from different partitions can share a sequence.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from fareweather.frames import broadcast_if_small, extend, create_local_dataframe, named
from fareweather.llm.packing_plan import Slot, plan_slots
from fareweather.llm.tables import stored
from fareweather.llm.tokens import SEQUENCE_TOKENS

# Approximate maximum size of the salt buckets in which pieces of one length are ranked.
RANKING_BUCKET_SIZE = 1_000_000
_MIN_SALT_BUCKETS = 32

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    ranked_at_once: int = RANKING_BUCKET_SIZE,
) -> DataFrame:
    """Add sequence_id and offset to (doc_id, piece, length) rows, as from ``tokenize_and_chunk``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    placed in a deterministic order based on their ids. Duplicate rows and rows with null ids each
    get their own position. Other columns are preserved, but an existing sequence_id or offset is
    replaced. Empty input gives an empty result. Raises ValueError if a length is null, below 1 or
    above ``capacity``.
    """
    nested = pieces.drop(*_PLACEMENT_COLUMNS).select(struct("*").alias("row"))
    rows = stored(extend(nested, number="monotonically_increasing_id()"), "pieces")
    keys = rows.select(
        "number", "row.doc_id", "row.piece", *named(length="bigint(row.length)")
    )
    by_length = keys.groupBy(expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
    counts = dict(by_length.count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")

    plan = plan_slots(counts, capacity)
    slots = create_local_dataframe(
        pieces.sparkSession, plan, dict.fromkeys(Slot._fields, "bigint")
    )
    ranked = _rank_pieces_per_length(
        keys, _MIN_SALT_BUCKETS + max(counts.values(), default=0) // ranked_at_once
    )
    joined = ranked.join(broadcast_if_small(slots, len(plan)), "length")
    placements = joined.filter("rank >= first_rank AND rank < end_rank").select(
        "number",
        *named(
            sequence_id="first_sequence + (rank - first_rank) DIV copies",
            offset="first_offset + (rank - first_rank) % copies * length",
        ),
    )
    packed = rows.join(broadcast_if_small(placements, sum(counts.values())), "number")
    return packed.select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's length, its token ids, and the doc_ids and offsets of its pieces.

    Each group holds at most one sequence of tokens. The offsets are the attention mask boundaries.
    """
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    sequences = packed.groupBy("sequence_id").agg(
        *named(length="sum(length)", parts=parts_expr)
    )
    return sequences.select(
        "sequence_id",
        "length",
        *named(
            ids="aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))",
            doc_ids="parts.doc_id",
            offsets="parts.offset",
        ),
    )


def _rank_pieces_per_length(keys: DataFrame, n_buckets: int) -> DataFrame:
    """Rank the pieces of each length from 0, as salt bucket offset plus rank within the bucket."""
    salted = extend(
        keys, share=f"pmod(xxhash64(coalesce(doc_id, number), piece), {n_buckets})"
    )
    offset_expr = "sum(count) OVER (PARTITION BY length ORDER BY share) - count"
    bucket_offsets = extend(
        salted.groupBy("length", "share").count(), before=offset_expr
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY length, share ORDER BY doc_id, piece, number)"
    )
    ranked = extend(salted, within=rank_expr).join(bucket_offsets, ["length", "share"])
    return ranked.select("number", "length", *named(rank="before + within - 1"))
