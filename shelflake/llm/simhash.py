"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Each is bucketed under several
bit masks, constructed so that any two fingerprints within the Hamming radius share at least one bucket. Oversized
buckets are split recursively with masks over their remaining bits. This introduces no false negatives and limits
each pairwise comparison to at most `MAX_BUCKET_SIZE` fingerprints.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    lit,
    lower,
    lpad,
    struct,
)
from xxhash import xxh64_intdigest

from shelflake.llm.arrays import lengths_to_offsets, valid_window_starts
from shelflake.llm.components import connected_components, local_connected_components
from shelflake.llm.documents import (
    KEY,
    join_results,
    key_columns,
    select_unique_documents,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from shelflake.llm.tasks import split_into_blocks, apply_row_udf, get_row_sizes
from shelflake.sources.scratch import materialise, materialise_with_metrics

FINGERPRINT_BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 128
# The number of masks doubles with each additional bit of radius.
MAX_RADIUS = 6

_SHINGLE_BATCH_SIZE = 2**16
_MEMBER_BATCH_SIZE = 2**14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer, setting each bit that is set in over half the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def covering_masks(mask: int, radius: int) -> list[int]:
    """Return supersets of `mask` such that, for any `radius` bits outside `mask`, at least one excludes them all.

    Each bit outside `mask` is assigned a non-zero vector over GF(2) of length `radius + 1`. Each such vector also
    defines a mask, which adds the bits whose vectors have an odd dot product with it. The guarantee holds because
    any `radius` vectors are all orthogonal to some non-zero vector.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    # The sign bit has a negative weight in two's complement.
    bit_values = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in free_bits
    ]
    return [
        mask
        | sum(
            value
            for i, value in enumerate(bit_values)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def links(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return edges with the same connected components as the graph of all `fingerprint` pairs within `radius` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS} bits.")
    bucket_key = ["mask", "masked"]
    small_bucket_dfs = []
    bucketed_df = _assign_buckets(
        fingerprints_df.withColumn("mask", lit(0)), [0], radius
    )
    while True:
        oversized_masks_expr = f"collect_set(if(count > {MAX_BUCKET_SIZE}, mask, NULL))"
        bucket_sizes_df, metrics = materialise_with_metrics(
            bucketed_df.groupBy(bucket_key).count().filter("count > 1"),
            masks=oversized_masks_expr,
        )
        candidates_df = materialise(bucketed_df.join(bucket_sizes_df, bucket_key))
        small_bucket_dfs.append(candidates_df.filter(col("count") <= MAX_BUCKET_SIZE))
        if not metrics["masks"]:
            break
        bucketed_df = _assign_buckets(
            candidates_df.filter(col("count") > MAX_BUCKET_SIZE),
            metrics["masks"],
            radius,
        ).distinct()

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(
                get_row_sizes(batch["members"]), _MEMBER_BATCH_SIZE
            ):
                yield pa.record_batch(
                    list(_find_spanning_edges(batch["members"][block], radius)),
                    names=["node", "root"],
                )

    buckets_df = (
        reduce(DataFrame.union, small_bucket_dfs)
        .groupBy(bucket_key)
        .agg(collect_set("fingerprint").alias("members"))
    )
    return buckets_df.select("members").mapInArrow(
        generate_edges, "node long, root long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Add a hex `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Documents are connected when their fingerprints differ in at most `radius` bits. Words are split on ASCII
    whitespace, and ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle.
    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows get the same result,
    and a component whose ids are all null has a null `component_id`. Existing columns with the output names are
    overwritten. Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    temp_name = temp_column_name()
    group_col = col(temp_name)
    hex_fingerprint = lower(
        lpad(F.hex(group_col["fingerprint"]), FINGERPRINT_BITS // 4, "0")
    )
    result = struct(
        hex_fingerprint.alias("fingerprint"),
        group_col["leader"]["doc_id"].alias("component_id"),
    )
    return with_struct_fields(
        join_results(
            docs, _find_duplicate_groups(docs, shingle_words, radius), temp_name
        ),
        result,
    ).drop(temp_name)


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id, unchanged, from each `near_duplicates` group.

    Ties on id are broken by text hash, and only one copy of a duplicate row is kept.
    """
    return select_unique_documents(
        docs,
        _find_duplicate_groups(docs, shingle_words, radius).filter(
            "id = leader.id AND digest = leader.digest"
        ),
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each `KEY` with its `fingerprint` and `leader`, the key and `doc_id` of the first document in its group."""
    simhash_col = apply_row_udf(
        lambda text: [fingerprint(text, shingle_words)],
        "fingerprint long",
        text_bytes(),
    )
    fingerprints_df = docs.select(
        *key_columns(),
        col("doc_id").cast("long"),
        simhash_col["fingerprint"].alias("fingerprint"),
    )
    fingerprints_df = materialise(fingerprints_df.distinct()).withColumn(
        "itself", struct(*KEY, "doc_id")
    )
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("itself").alias("first"))
    )

    roots_df = connected_components(links(distinct_df, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders_df = materialise(
        components_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    # The inputs of these joins come directly from a shuffle, so Spark can split the skewed partition of a large group.
    return fingerprints_df.join(
        components_df.join(leaders_df, "root"), "fingerprint"
    ).select(*KEY, "fingerprint", "leader")


def _assign_buckets(
    fingerprints_df: DataFrame, masks: Iterable[int], radius: int
) -> DataFrame:
    """Assign each `fingerprint` to one bucket per covering mask of its current `mask`, which must be in `masks`."""
    mask_families_json = json.dumps(
        {mask: covering_masks(mask, radius) for mask in masks}
    )
    mask_family = from_json(lit(mask_families_json), "map<string, array<long>>")[
        col("mask").cast("string")
    ]
    exploded_df = fingerprints_df.select(
        "fingerprint", explode(mask_family).alias("mask")
    )
    return exploded_df.withColumn("masked", expr("fingerprint & mask"))


def _find_spanning_edges(
    buckets: pa.Array, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest (fewer edges than members) connecting members of the same bucket within `radius` bits."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    src_nodes = []
    dst_nodes = []
    for shift in range(1, sizes.max()):
        pair_starts = valid_window_starts(offsets, shift + 1)
        match_indices = pair_starts[
            np.bitwise_count(
                (members[pair_starts] ^ members[pair_starts + shift]).view(np.uint64)
            )
            <= radius
        ]
        src_nodes.append(members[match_indices])
        dst_nodes.append(members[match_indices + shift])
    return local_connected_components(
        np.concatenate(src_nodes), np.concatenate(dst_nodes)
    )
