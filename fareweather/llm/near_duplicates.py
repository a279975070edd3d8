"""Near-duplicate document clustering with MinHash LSH and connected components.

1. A single pass reduces each text to a fingerprint of its shingle set and one bucket per band.
2. Documents with identical sets are linked immediately, and only the smallest id is compared further.
3. Buckets with the same smallest member (the hub) form a candidate group. A text is therefore
   shuffled once per group rather than once per band, and not at all if it shares no bucket.
4. Candidate groups are hash-partitioned into blocks of bounded size. A task verifies the pairs of
   one block, by signature and then by full set, and returns a spanning forest instead of the pairs.
5. In groups that span several blocks, members with too many unique shingles to have another match
   are pruned. Those still outside the group's largest cluster are compared with all the others,
   one pair of blocks at a time. Large groups of near duplicates or templated texts thus take
   linear work, and every pair that shares a bucket is resolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareweather.frames import (
    broadcast_if_small,
    extend,
    materialize,
    named,
    temporary_table,
)
from fareweather.llm.components import connected_components
from fareweather.llm.hot_keys import with_group_totals
from fareweather.llm.minhash import MinHash, shingle_owners

BLOCK_SHINGLES = 1_000_000

# Fixed weight added to each document's shingle count, which bounds the number of rows per block.
_ROW_WEIGHT = 1000

_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, hash_sum long, square_sum long, buckets array<long>"
)
_SHINGLE_SETS_SCHEMA = "doc_id long, signature binary, shingles binary"


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of (doc_id, text).

    Texts are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in
    the connected component, and that document is marked ``kept``. ``block_shingles`` bounds task
    memory and does not affect the result.

    A null or blank text has no shingles and matches nothing. Long texts are not truncated. Rows
    with the same id count as one document: each gets an output row in the same cluster. A row with
    a null id matches nothing, has a null ``component_id`` and is kept. Other columns are ignored,
    and empty input gives an empty result.
    """
    texts = docs.select(named(doc_id="bigint(doc_id)", text="string(text)"))
    with temporary_table(
        texts.mapInArrow(minhash.sketch, _SKETCHES_SCHEMA)
    ) as sketches:
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        fingerprint_cols = ["n_shingles", "hash_sum", "square_sum"]
        copies = with_group_totals(
            eligible,
            fingerprint_cols,
            "doc_id",
            "low < high",
            low="min(doc_id)",
            high="max(doc_id)",
        ).select(named(node="doc_id", parent="low"))
        deduped = eligible.groupBy(*fingerprint_cols, "buckets").agg(
            *named(doc_id="min(doc_id)")
        )
        components = _cluster_duplicates(
            texts, _build_candidate_groups(deduped), copies, minhash, block_shingles
        )
        components = broadcast_if_small(components, components.count())
        return materialize(
            sketches.join(components, expr("doc_id = node"), "left").select(
                "doc_id",
                "n_shingles",
                *named(component_id="coalesce(parent, doc_id)", kept="parent IS NULL"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    If several rows share that id, only one is kept. Rows with a null id are kept, as are documents
    without words. See ``near_duplicate_classes``.
    """
    clusters = near_duplicate_classes(docs, minhash).filter("doc_id IS NOT NULL")
    duplicates = materialize(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    n_affected, n_repeated = duplicates.selectExpr("count(*)", "count_if(kept)").first()
    result = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), n_affected), "doc_id", "anti"
    )
    if n_repeated:
        repeated_ids = broadcast_if_small(
            duplicates.filter("kept").select("doc_id"), n_repeated
        )
        result = result.union(
            docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id"])
        )
    return result.to(docs.schema)


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return the distinct (hub, doc_id, weight) rows for documents that share an LSH bucket."""
    entries = sketches.select(
        "doc_id",
        *named(weight=f"n_shingles + {_ROW_WEIGHT}", bucket="explode(buckets)"),
    )
    collisions = with_group_totals(
        entries,
        ["bucket"],
        "doc_id",
        "hub < high",
        hub="min(doc_id)",
        high="max(doc_id)",
    )
    return collisions.select("hub", "doc_id", "weight").distinct()


def _cluster_duplicates(
    texts: DataFrame,
    members: DataFrame,
    copies: DataFrame,
    minhash: MinHash,
    limit: int,
) -> DataFrame:
    """Return (node, parent) components from matches within groups and the edges in ``copies``."""
    members = materialize(
        with_group_totals(members, ["hub"], "doc_id", blocks=_block_count_expr(limit))
    )
    n_members, n_split = members.selectExpr("count(*)", "count_if(blocks > 1)").first()
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id"), n_members), "doc_id", "semi"
    )

    with temporary_table(
        candidates.distinct().mapInArrow(minhash.describe, _SHINGLE_SETS_SCHEMA)
    ) as sets:
        block_edges = _links(_tiles_within_blocks(members), sets, minhash)
        components = connected_components(copies.union(block_edges))
        if not n_split:
            return components
        split_members = members.filter("blocks > 1")
        split_sets = sets.join(
            broadcast_if_small(split_members.select("doc_id"), n_split),
            "doc_id",
            "semi",
        )
        cross_tiles = _tiles_across_blocks(
            _prune_candidates(split_members, split_sets, minhash), components, limit
        )
        cross_edges = materialize(_links(cross_tiles, split_sets, minhash))
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _links(tiles: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Join tile members to their shingle sets and return each tile's spanning forest edges."""
    joined = tiles.join(sets.filter("length(shingles) > 0"), "doc_id")
    return joined.groupBy("hub", "low", "high").applyInArrow(
        lambda key, tile: minhash.link_tile(tile, across_blocks=key[1] != key[2]),
        "node long, parent long",
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose fraction of shingles shared with any other set meets the threshold."""
    keyed = extend(
        sets, owner="xxhash64(doc_id, shingles)", size="bigint(length(shingles) / 8)"
    )
    owners = keyed.select("owner", "shingles").mapInArrow(
        shingle_owners, "shingle long, owner long"
    )
    sole_owners = owners.groupBy("shingle").agg(
        *named(owner="if(count(*) = 1, max(owner), NULL)")
    )
    unique_counts = keyed.drop("signature", "shingles").join(
        sole_owners.groupBy("owner").count(), "owner", "left"
    )
    threshold = minhash.exact_threshold
    can_match = f"(size - coalesce(count, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    return members.join(
        materialize(unique_counts.filter(can_match).select("doc_id")), "doc_id", "semi"
    )


def _block_count_expr(limit: int, condition: str = "true") -> str:
    """Build the SQL aggregate for the number of blocks needed by rows matching ``condition``."""
    total_weight = f"sum(if({condition}, weight, 0))"
    return f"int(least(ceil({total_weight} / {limit}), count_if({condition})))"


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub to every block to connect their forests."""
    block_expr = "array(pmod(hash(hub, doc_id), blocks))"
    assigned = extend(
        members,
        block=f"explode(if(doc_id = hub, sequence(0, blocks - 1), {block_expr}))",
    )
    return assigned.select(
        "hub", "doc_id", "block", *named(low="block", high="block", node="doc_id")
    )


def _tiles_across_blocks(members: DataFrame, stars: DataFrame, limit: int) -> DataFrame:
    """Build tiles pairing each block outside a group's largest cluster with every block.

    The root of the largest cluster becomes the new hub.
    """
    labeled = members.join(stars, expr("doc_id = node"), "left").select(
        "hub", "doc_id", "weight", *named(node="coalesce(parent, doc_id)")
    )
    with_sizes = materialize(
        with_group_totals(labeled, ["hub", "node"], "doc_id", size="count(*)")
    )
    with_anchor = with_group_totals(
        with_sizes, ["hub"], "doc_id", anchor="max(struct(size, node)).node"
    )
    merged = with_anchor.select(
        *named(hub="anchor"), "doc_id", "weight", "node"
    ).distinct()
    with_block_counts = with_group_totals(
        materialize(merged),
        ["hub"],
        "doc_id",
        "outside > 0",
        outside=_block_count_expr(limit, "node != hub"),
        inside=_block_count_expr(limit, "node = hub"),
    )
    block_expr = "if(node = hub, outside + pmod(hash(doc_id), inside), pmod(hash(doc_id), outside))"
    partner_expr = "explode(sequence(0, outside - 1 + if(node = hub, 0, inside)))"
    return extend(with_block_counts, block=block_expr, partner=partner_expr).select(
        "hub",
        "doc_id",
        "block",
        "node",
        *named(low="least(block, partner)", high="greatest(block, partner)"),
    )
