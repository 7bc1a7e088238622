"""Near-duplicate detection with 64-bit SimHash fingerprints and multi-index hashing.

Fingerprints are split into enough segments that any two within the maximum distance differ by at
most one bit in some segment (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Each segment has a hash table. Candidates come from the buckets in the
Hamming ball around each bucket key and are verified against the full Hamming distance.

Exact duplicates share a fingerprint and are searched once. Large buckets are split into blocks that
are paired and compared in parallel. Fingerprints in oversized buckets are reindexed with longer
keys. Each task emits only the edges needed to keep its matches connected.

All joins are sort-merge joins. The planner estimates an exploded table's size from its source
files, and would otherwise broadcast the probes, which number about thirty per fingerprint.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, pairwise, repeat, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    to_json,
)

from wattline.errors import InvalidInputError
from wattline.llm.bypass import split_by_keys
from wattline.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from wattline.llm.expressions import document_key, unique_column_name
from wattline.llm.salting import explode_salts, salt, salt_bitmask
from wattline.llm.texts import annotate, iter_words
from wattline.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 1 << 16

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
_BLOCK_BITS = 9
_BUCKET_KEYS = ["table", "key"]

# Maximum number of tables per refined index. At a distance of 3, their keys have 40 and 52 bits.
_REFINEMENT_TABLE_LIMITS = (56, 560)


class _LshIndex(NamedTuple):
    """One key bitmask per table. Near duplicates differ by at most `radius` bits in some key."""

    masks: list[int]
    radius: int


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    The text is split on ASCII whitespace with A-Z lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text without words has fingerprint zero.
    """
    words = iter_words(text.lower())
    head = list(islice(words, shingle_words))
    word_iters = tee(chain(head, words), len(head))
    shingles = map(
        b" ".join,
        zip(*(islice(it, start, None) for start, it in enumerate(word_iters))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row.

    Fingerprints within `max_distance` bits are linked, and each connected component is labeled with
    its smallest id. Null and blank texts have fingerprint zero, which is linked like any other.
    Duplicate rows and rows with null ids are preserved; a component with only null ids has a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    members = materialize(
        _assign_components(documents, shingle_words, max_distance), "members"
    )
    components = members.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id"), salt_bitmask()
    )
    return members.join(
        explode_salts(components).hint("merge"), ["root", "salt"]
    ).select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `group_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties on id and text are broken by the other
    columns. A Bloom filter lets ids with no dropped rows bypass the shuffle.
    """
    key_col = unique_column_name(documents, "document")
    rank_col = unique_column_name(documents, "copy")
    members = _assign_components(documents, shingle_words, max_distance).select(
        "document", "root"
    )
    members = materialize(members, "members")
    canonical = materialize(
        members.groupBy("root").agg(F.min("document").alias("document")), "firsts"
    )
    affected_ids = materialize(_ids_with_dropped_rows(members, canonical), "losing-ids")
    candidates, unaffected = split_by_keys(documents, col("doc_id"), affected_ids)

    # The join key on this side needs no cast, so the window below reuses the join's partitioning.
    keyed = candidates.withColumn(key_col, document_key())
    matched = (
        canonical.select(col("document").alias(key_col))
        .hint("merge")
        .join(keyed, key_col)
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    ranked = matched.withColumn(rank_col, tiebreaker).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col).union(unaffected)


def _ids_with_dropped_rows(members: DataFrame, canonical: DataFrame) -> DataFrame:
    """Return the ids with more rows in `members` than in `canonical` (one row per component)."""
    member_ids = members.select("document.doc_id", lit(1).alias("surplus"))
    deltas_by_id = member_ids.union(
        canonical.select("document.doc_id", lit(-1))
    ).groupBy("doc_id")
    return (
        deltas_by_id.agg(F.sum("surplus").alias("n_lost"))
        .filter("n_lost > 0")
        .select("doc_id")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`node`, `parent`) that transitively connect pairs within `max_distance` bits.

    `fingerprints` must have one row per distinct `fingerprint`. Buckets over `max_bucket_size` are
    passed to a refined index instead of being compared with each other, which does not affect the
    result. Up to a distance of 3, buckets in the finest index hold at most 4,096 fingerprints, so
    the number of comparisons grows linearly with the input regardless of skew.
    """
    if not 0 <= max_distance < 64:
        raise InvalidInputError("the distance must be from 0 to 63 bits")
    indexes = [
        _LshIndex(_segment_masks(max_distance // 2 + 1), min(max_distance, 1)),
        *(
            _build_refined_index(max_distance, max_tables)
            for max_tables in _REFINEMENT_TABLE_LIMITS
        ),
    ]
    pairs = _candidate_block_pairs(fingerprints, indexes, max_bucket_size)
    repartitioned = pairs.repartition(col("probing")[0], col("block")[0])
    return repartitioned.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), EDGE_SCHEMA
    )


def _segment_masks(n_segments: int) -> list[int]:
    bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    return [(1 << end) - (1 << start) for start, end in pairwise(bounds)]


def _build_refined_index(max_distance: int, max_tables: int) -> _LshIndex:
    """Build one table per combination of segments that may differ, keyed by the other segments."""
    n_segments = max(
        (
            n
            for n in range(max_distance + 1, 65)
            if math.comb(n, max_distance) <= max_tables
        ),
        default=max_distance + 1,
    )
    return _LshIndex(
        list(
            map(
                sum, combinations(_segment_masks(n_segments), n_segments - max_distance)
            )
        ),
        0,
    )


def _candidate_block_pairs(
    fingerprints: DataFrame, indexes: list[_LshIndex], max_bucket_size: int
) -> DataFrame:
    """Return block pairs (`probing`, `block`) covering all pairs of near-duplicate fingerprints."""
    index, *refined_indexes = indexes
    blocks = materialize(_build_bucket_blocks(fingerprints, index.masks), "buckets")
    blocks = blocks.select("*", salt(col("block")[0]))
    buckets = blocks.groupBy(*_BUCKET_KEYS).agg(
        F.sum(size("block")).alias("n"), salt_bitmask()
    )
    probes = _generate_probes(blocks, index.radius).hint("merge")
    matches = probes.join(buckets, _BUCKET_KEYS).filter("key != own_key OR n > 1")
    is_oversized = col("n") > max_bucket_size
    oversized = (
        materialize(buckets.filter(is_oversized), "crowded")
        if refined_indexes
        else None
    )
    if oversized is None or oversized.isEmpty():
        return _join_matched_blocks(matches, blocks)

    oversized_keys = oversized.select(
        "table", col("key").alias("own_key"), lit(True).alias("crowded")
    )
    flagged = matches.withColumn("crowded", is_oversized)
    remaining = flagged.join(
        oversized_keys.hint("merge"), oversized_keys.columns, "anti"
    )
    oversized_blocks = blocks.join(
        explode_salts(oversized).hint("merge"), [*_BUCKET_KEYS, "salt"]
    )
    to_reindex = oversized_blocks.select(
        explode("block").alias("fingerprint")
    ).distinct()
    return _join_matched_blocks(remaining, blocks).unionByName(
        _candidate_block_pairs(to_reindex, refined_indexes, max_bucket_size)
    )


def _generate_probes(blocks: DataFrame, radius: int) -> DataFrame:
    """Explode each block into one row per lookup `key`, within a Hamming radius of 0 or 1."""
    # For keys one bit apart, only the key with that bit set probes, so half the ball is enough.
    flips = _to_signed_long_array([0, *(1 << bit for bit in range(64) if radius)])
    source_key, flip = col("own_key"), col("flip")
    return (
        blocks.withColumnsRenamed({"key": "own_key", "block": "probing"})
        .withColumn("flip", explode(flips))
        .filter(source_key.bitwiseAND(flip) == flip)
        .select(
            "table", source_key.bitwiseXOR(flip).alias("key"), source_key, "probing"
        )
    )


def _join_matched_blocks(matches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each probe to the blocks of its matched bucket, emitting same-bucket pairs only once."""
    is_ordered_pair = col("probing")[0] <= col("block")[0]
    return (
        explode_salts(matches)
        .join(blocks.hint("merge"), [*_BUCKET_KEYS, "salt"])
        .filter((col("key") != col("own_key")) | is_ordered_pair)
        .select("probing", "block")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint`, `salt` and component `root` fingerprint."""
    if shingle_words < 1:
        raise InvalidInputError("a shingle needs at least one word")
    hashed = annotate(
        documents.select(document_key().alias("document"), "text"),
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint bigint",
    )
    salted = materialize(hashed.drop("text"), "fingerprints").select(
        "*", salt("document")
    )
    fingerprints = materialize(
        salted.groupBy("fingerprint").agg(salt_bitmask()), "distinct"
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    roots = roots.withColumnRenamed("node", "fingerprint")
    linked = fingerprints.join(roots.hint("merge"), "fingerprint")
    members = salted.join(
        explode_salts(linked).hint("merge"), ["fingerprint", "salt"], "left"
    )
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _to_signed_long_array(unsigned: list[int]) -> Column:
    return lit(np.array(unsigned, np.uint64).view(np.int64).tolist()).cast(
        "array<bigint>"
    )


def _build_bucket_blocks(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Build the buckets of every table, split into blocks of at most 512 fingerprints.

    The sort range-partitions the entries, which spreads a skewed bucket across tasks. The sort key
    is unique, so a retried task produces the same blocks.
    """
    entries = fingerprints.select(
        "fingerprint", posexplode(_to_signed_long_array(masks)).alias("table", "mask")
    )
    key = col("fingerprint").bitwiseAND(col("mask")).alias("key")
    return (
        entries.select("table", key, "fingerprint")
        .sort(*_BUCKET_KEYS, "fingerprint")
        .withColumn("stretch", shiftright(monotonically_increasing_id(), _BLOCK_BITS))
        .groupBy(*_BUCKET_KEYS, "stretch")
        .agg(collect_list("fingerprint").alias("block"))
        .drop("stretch")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def find_matching_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        rows, columns = np.nonzero(distances <= max_distance)
        return np.stack([left[rows], right[columns]])

    return contract_to_stars(
        find_matching_pairs(left.values.to_numpy(), right.values.to_numpy())
        for batch in batches
        for left, right in zip(batch["probing"], batch["block"], strict=True)
    )
