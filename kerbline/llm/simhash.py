"""SimHash near-duplicate detection using meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some *variant* is within ``floor(r / 2)``
bits of one and ``ceil(r / 2)`` bits of the other. Each distinct fingerprint is exploded into all variants within
``ceil(r / 2)`` bits, and shuffling by variant co-locates similar fingerprints. Bucket size is bounded by the
number of variants per fingerprint, so heavily duplicated texts do not create hot keys.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import sliced_udf
from kerbline.llm.corpus import filter_by_keys, read_texts, text_or_empty
from kerbline.operators.components import connected_components
from kerbline.operators.joins import prepare_lookup_table
from kerbline.sources.scratch import checkpoint_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# A radius of 6 already needs 43,745 variants per fingerprint; a radius of 7 would need 679,121.
_MAX_SUPPORTED_DISTANCE = 6
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a bigint, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` forms a single shingle, and null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                _simhash_bits(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return sliced_udf(compute_fingerprints, "bigint")(
        text_or_empty(text).cast("binary")
    )


def _simhash_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        native_hashes = np.frombuffer(digests, ">u8").astype(np.uint64)
        bit_counts += (
            np.unpackbits(native_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(native_hashes)
    return 2 * bit_counts > n_shingles


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct edges (``a``, ``b``) that give the same connected components as all near-duplicate pairs.

    Nodes are distinct ``fingerprint`` values. When two fingerprints share a midpoint variant, the fingerprint
    nearest to that variant (the hub) is within ``max_distance`` of both, so each is paired only with the hub.
    Candidate pairs are then filtered by Hamming distance, which is required for an odd radius.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    bit_flips = (
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    return (
        fingerprints.selectExpr(
            "fingerprint",
            f"explode(from_json('{masks.tolist()}', 'array<bigint>')) AS mask",
        )
        .selectExpr("fingerprint ^ mask AS variant", "mask")
        .withColumn(
            "hub_mask",
            F.first("mask").over(
                variant_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(f"bit_count(mask ^ hub_mask) BETWEEN 1 AND {max_distance}")
        .selectExpr("variant ^ mask AS member", "variant ^ hub_mask AS hub")
        .selectExpr("least(member, hub) AS a", "greatest(member, hub) AS b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints within Hamming distance ``max_distance`` are connected, so null and blank texts form one group.
    Texts are not truncated and duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints = checkpoint_rows(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    fingerprint_stats = checkpoint_rows(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_fingerprint_edges(
            _repartition_fingerprints(fingerprint_stats), max_distance
        )
    )
    duplicates = checkpoint_rows(
        fingerprint_stats.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = prepare_lookup_table(
        duplicates.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = prepare_lookup_table(
        duplicates.join(component_ids, "component").select(
            "fingerprint", "component_id"
        )
    )
    return doc_fingerprints.join(component_lookup, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _repartition_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Repartition before the explode, since Spark sizes partitions by bytes and cannot anticipate the fan-out."""
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return fingerprints.select("fingerprint").repartition(n_partitions)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Rows with a duplicate or null id are kept if that id represents any group, and are deduplicated by id and text.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    affected_ids = checkpoint_rows(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(F.bool_or(is_representative).alias("leads"), F.count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    join_key = {"doc_id": F.col("doc_id")}
    unaffected_docs = filter_by_keys(docs, affected_ids, join_key, "left_anti")
    ids_to_deduplicate = affected_ids.filter("leads")
    if ids_to_deduplicate.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_keys(docs, ids_to_deduplicate, join_key, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
