"""Near-duplicate detection using SimHash, indexed by deletion-variant signatures.

To search within Hamming distance ``k``, fingerprints are split into only ``k // 2 + 1`` segments,
so some segment differs in at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard; near duplicates then share a variant, and an equi-join finds them. The variants are longer
than the ``k + 1`` exact segments otherwise needed, so they yield far fewer false positives.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waybill.llm.components import connected_components
from waybill.llm.frames import deterministic_salt, salted_lookup, unique_column_name
from waybill.llm.tasks import map_texts, to_utf8_bytes
from waybill.session import checkpoint_dataframe

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4
SIGNATURE_COLUMNS = ["wildcard", "variant"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 32
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's shingles of
    ``shingle_words`` words, with A-Z lowercased. A shorter text is a single shingle; text that is
    null or has no words has fingerprint zero. Fingerprints within Hamming distance ``max_distance``
    are connected, and ``component_id`` is the smallest id in the connected component.

    Identical fingerprints are deduplicated before the search. Variants shared by more than
    ``crowd`` fingerprints skip pairwise comparison; this threshold does not affect the result.

    Rows that share a ``doc_id`` are versions of one document and belong to the same component. A
    row with a null id has no edges and a null component. Empty input gives empty output.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )
    fingerprints = checkpoint_dataframe(
        docs.select("doc_id", fingerprint.alias("fingerprint"))
    )

    rows_with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    nodes = rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # Each row is about to explode into 64, so AQE must not coalesce these small partitions.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = checkpoint_dataframe(nodes.repartition(num_partitions, "node"))

    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, crowd)
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return salted_lookup(fingerprints, labels, "fingerprint", ["doc_id"]).select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
            "component_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each ``near_duplicates`` group, ordered by ``doc_id`` then ``text``.

    Rows with a null ``doc_id`` are all kept. The columns are unchanged.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    rank_col = unique_column_name(docs, "rank")
    deduplicated = (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return edges that connect all ``nodes`` with distinct fingerprints within ``max_distance``.

    Every such pair shares a variant. Variants shared by at most ``crowd`` fingerprints are handled
    by a self-join; fingerprints in larger buckets are connected through midpoints.
    """
    entries = checkpoint_dataframe(_find_shared_variants(nodes, max_distance))
    hot_bucket_nodes = (
        entries.filter(F.col("sharers") > crowd)
        .select("node", "fingerprint")
        .distinct()
    )
    return _find_verified_pairs(
        entries.filter(F.col("sharers") <= crowd), max_distance
    ).union(_find_midpoint_edges(hot_bucket_nodes, max_distance))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row_bits, text in zip(fingerprint_bits, to_utf8_bytes(texts)):
        # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        row_bits[:] = bit_counts > len(hashes) // 2
    return np.packbits(fingerprint_bits).view(np.int64)


def _segment_boundaries(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    return [BITS * i // num_segments for i in range(num_segments + 1)]


def _masks_to_literal(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _find_shared_variants(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return the index entries that share a variant, with the bucket size in ``sharers``."""
    masks = [
        (1 << high) - (1 << low) - (1 << wildcard)
        for low, high in pairwise(_segment_boundaries(max_distance))
        for wildcard in range(low, high)
    ]
    index = (
        nodes.withColumn("salt", deterministic_salt("fingerprint", salts=BITS))
        .select("*", F.posexplode(_masks_to_literal(masks)).alias(*SIGNATURE_COLUMNS))
        .withColumn("variant", F.col("variant").bitwiseAND(F.col("fingerprint")))
    )
    # Collect the salts in use as a 64-bit bitmask, which keeps this a plain hash aggregate.
    buckets = (
        index.groupBy(SIGNATURE_COLUMNS)
        .agg(
            F.count("*").alias("sharers"),
            F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        )
        .filter(F.col("sharers") > 1)
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: F.getbit("salts", bit) == 1
    )
    salted_buckets = buckets.select(
        *SIGNATURE_COLUMNS, "sharers", F.explode(salts).alias("salt")
    )
    return index.join(
        salted_buckets.hint("shuffle_hash"), [*SIGNATURE_COLUMNS, "salt"]
    ).drop("salt")


def _find_verified_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        entries.select(*SIGNATURE_COLUMNS, F.struct("node", "fingerprint").alias(side))
        for side in ("one", "other")
    )
    diff_bits = F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))
    # A pair with an identical segment matches on all of its variants; keep only the first match.
    is_first_match = (F.getbit(diff_bits, "wildcard") == 1) | F.col("wildcard").isin(
        _segment_boundaries(max_distance)
    )
    return (
        left.join(right, SIGNATURE_COLUMNS)
        .filter((F.col("one.node") < F.col("other.node")) & is_first_match)
        .filter(F.bit_count(diff_bits) <= max_distance)
        .select(F.col("one.node").alias("one"), F.col("other.node").alias("other"))
    )


def _find_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints through shared Hamming midpoints, in linear work.

    Each fingerprint is expanded to every value within ``ceil(max_distance / 2)`` bits. A node
    within ``floor(max_distance / 2)`` bits of a midpoint is within ``max_distance`` of all other
    nodes at that midpoint, so it serves as their hub. The number of nodes per midpoint is bounded
    by the number of midpoints per fingerprint.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(BITS), num_flips)
    ]
    midpoints = nodes.withColumn(
        "move", F.explode(_masks_to_literal(flip_masks))
    ).select(
        "node",
        F.col("fingerprint").bitwiseXOR(F.col("move")).alias("midpoint"),
        F.when(F.bit_count("move") <= max_distance // 2, F.col("node")).alias("hub"),
    )
    hub = F.min("hub").over(Window.partitionBy("midpoint"))
    return midpoints.select(hub.alias("one"), F.col("node").alias("other"))
