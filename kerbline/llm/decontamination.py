"""Detect benchmark contamination in training documents by exact word matching with suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and searches it for every benchmark
suffix that meets the minimum match length. Documents are never shuffled. A benchmark too large to broadcast
is processed in blocks, with one scan per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is an n-gram
of ``window`` words from an item; a shorter item forms a single window, and an item with no words has none.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    slice_by_size,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    share,
    get_sizes,
    sliced_udf,
    make_struct_array,
)
from kerbline.llm.corpus import (
    filter_by_keys,
    read_corpus_table,
    read_texts,
    text_or_empty,
)
from kerbline.llm.suffix_array import Matches, SuffixArray
from kerbline.operators.joins import join_null_safe, prepare_lookup_table
from kerbline.operators.keys import first_per_key

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

_MATCH_SCHEMA = "item_id string, item_start bigint, doc_start bigint, length bigint"
_OVERLAP_SCHEMA = f"n_words bigint, spans array<struct<start bigint, end bigint>>, matches array<struct<{_MATCH_SCHEMA}>>"
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of normalised words and the word count of each text."""
    normalized = [
        text.translate(_BYTE_NORMALIZATION_TABLE).strip() or None
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    return words.flatten(), get_sizes(words)


class _EncodedTexts:
    """Concatenated dictionary-encoded texts, with a separator before and after each text."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, separator: int):
        self.sizes = sizes
        self.codes = np.insert(codes, sizes_to_offsets(sizes), separator)
        self.starts = sizes_to_offsets(sizes + 1)[:-1] + 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]


class _BenchmarkBlock:
    """A block of benchmark items, encoded for matching against document shards."""

    def __init__(self, items: pa.Table, window: int):
        words, sizes = _words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._items = _EncodedTexts(encoded.indices.to_numpy() + 1, sizes, separator=-1)
        self._window = window
        n_windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self._windows = concat_ranges(self._items.starts, n_windows), np.repeat(
            np.minimum(sizes, window), n_windows
        )

    def findings(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, contaminated spans and longest match per item for each text in a shard."""
        shard, suffixes = self._index(texts)
        matches = suffixes.maximal_matches(self._items.codes, *self._windows)

        coverage_deltas = np.bincount(matches.shard_start, minlength=len(shard.codes))
        coverage_deltas -= np.bincount(
            matches.shard_start + matches.length, minlength=len(shard.codes)
        )
        starts, ends = (
            (np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0)) + 1)
            .reshape(-1, 2)
            .T
        )
        span_docs, offsets = shard.locate(starts)
        spans = make_struct_array(start=offsets, end=offsets + ends - starts)

        match_docs, longest = self._longest(shard, matches, per_document=True)
        return make_struct_array(
            n_words=shard.sizes,
            spans=make_list_array(np.bincount(span_docs, minlength=len(texts)), spans),
            matches=make_list_array(
                np.bincount(match_docs, minlength=len(texts)), longest
            ),
        )

    def longest_matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each item's longest match in a shard, including matches shorter than a window."""
        shard, suffixes = self._index(batch["text"])
        starts = concat_ranges(self._items.starts, self._items.sizes)
        hits = suffixes.search(
            self._items.codes, starts, np.full(len(starts), self._window)
        )
        item_indices, _ = self._items.locate(starts)
        by_length = np.lexsort((-hits.length, item_indices))
        best = by_length[
            run_start_mask(item_indices[by_length]) & (hits.length[by_length] > 0)
        ]
        first_positions = [
            suffixes.order[low:high].min()
            for low, high in zip(hits.low[best], hits.high[best])
        ]
        capped = Matches(
            starts[best], np.array(first_positions, np.int64), hits.length[best]
        )
        maximal = suffixes.maximal_matches(self._items.codes, *self._windows)
        match_docs, longest = self._longest(
            shard,
            Matches(*map(np.concatenate, zip(capped, maximal))),
            per_document=False,
        )
        return pa.RecordBatch.from_struct_array(longest).append_column(
            "doc_id", batch["doc_id"].take(match_docs)
        )

    def _index(self, texts: pa.Array) -> tuple[_EncodedTexts, SuffixArray]:
        """Encode texts and build their suffix array. Out-of-vocabulary words cannot match, so become separators."""
        words, sizes = _words(texts)
        shard = _EncodedTexts(
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1,
            sizes,
            separator=0,
        )
        return shard, SuffixArray(shard.codes)

    def _longest(
        self, shard: _EncodedTexts, matches: Matches, per_document: bool
    ) -> tuple[np.ndarray, pa.StructArray]:
        item_indices, item_starts = self._items.locate(matches.test_start)
        doc_indices, doc_starts = shard.locate(matches.shard_start)
        group_keys = item_indices + per_document * doc_indices * len(self._item_ids)
        order = np.lexsort(
            (matches.shard_start, item_starts, -matches.length, group_keys)
        )
        best = order[run_start_mask(group_keys[order])]
        return doc_indices[best], make_struct_array(
            item_id=self._item_ids.take(item_indices[best]),
            item_start=item_starts[best],
            doc_start=doc_starts[best],
            length=matches.length[best],
        )


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Broadcast]:
    """Deduplicate items and broadcast them in blocks, splitting until each fits ``block_bytes`` or has one item."""
    if window < 1:
        raise ValueError("a window has at least one word")

    def split_items(items: DataFrame, depth: int) -> Iterator[DataFrame]:
        n_items, n_bytes = items.selectExpr(
            "count(*)", "sum(octet_length(concat_ws(' ', item_id, text)) + 8)"
        ).first()
        if n_items > 1 and n_bytes > block_bytes:
            n_buckets = min(n_items, math.ceil(1.25 * n_bytes / block_bytes))
            bucket = F.pmod(F.xxhash64("item_id", "text", F.lit(depth)), n_buckets)
            for bucket_id in range(n_buckets):
                yield from split_items(items.filter(bucket == bucket_id), depth + 1)
        elif n_items or not depth:
            yield items

    distinct_items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    for block in split_items(distinct_items, 0):
        yield share(benchmark.sparkSession, _BenchmarkBlock(block.toArrow(), window))


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    def search_block(block: Broadcast) -> DataFrame:
        overlap = sliced_udf(
            lambda texts: block.value.findings(texts), _OVERLAP_SCHEMA, shard_bytes
        )(text_or_empty("text"))
        # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
        return docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(F.array(overlap))
        )

    def merge_overlaps(acc_df: DataFrame, block_df: DataFrame) -> DataFrame:
        hits = block_df.filter("size(spans) > 0").selectExpr(
            "doc_id", "text_hash", "struct(spans, matches) AS more"
        )
        joined = join_null_safe(
            acc_df,
            prepare_lookup_table(hits.distinct()),
            ["doc_id", "text_hash"],
            "left",
        )
        merged_columns = {
            name: F.coalesce(F.concat(name, f"more.{name}"), name)
            for name in ("spans", "matches")
        }
        return joined.withColumns(merged_columns).drop("more")

    return reduce(
        merge_overlaps, map(search_block, _blocks(benchmark, window, block_bytes))
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure the overlap between each row of ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    ``n_hit`` counts how many of the ``n_words`` are covered by a matching window. ``spans`` gives their word
    ranges [start, end), which overlap only if they come from different blocks. ``matches`` holds the longest match
    per matched item (earliest on ties), and ``item_ids`` holds those items' distinct ids as sorted strings.

    Texts are not truncated, and null text has no words. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``. Duplicate documents each produce a row, items are deduplicated and other columns
    are ignored. An empty benchmark produces no matches.
    """
    new_hits_sql = (
        "so_far.words + greatest(0, span.end - greatest(span.start, so_far.reach))"
    )
    return _find_overlaps(docs, benchmark, window, shard_bytes, block_bytes).selectExpr(
        "doc_id",
        "n_words",
        f"""aggregate(
            sort_array(spans),
            struct(0L AS words, 0L AS reach),
            (so_far, span) -> struct({new_hits_sql} AS words, greatest(so_far.reach, span.end) AS reach)
        ).words AS n_hit""",
        "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
        "sort_array(spans) AS spans",
        "sort_array(matches) AS matches",
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest match in any document for each ``item_id``, as a measure of benchmark leakage.

    A match spans ``length`` words, starting at ``item_start`` in the item and ``doc_start`` in ``doc_id``. Ties are
    broken by the lowest (``item_start``, ``doc_id``, ``doc_start``). Items with no matching words are omitted.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_slice in slice_by_size(get_sizes(batch["text"]), shard_bytes):
                    yield block.value.longest_matches(
                        batch[shard_slice].sort_by("doc_id", null_placement="at_start")
                    )

        return texts.mapInArrow(search_partition, f"{_MATCH_SCHEMA}, doc_id bigint")

    shard_matches = reduce(
        DataFrame.union,
        map(search_block, _blocks(benchmark, WINDOW_WORDS, block_bytes)),
    )
    order = ["shortness", "item_start", "doc_id", "doc_start"]
    return first_per_key(
        shard_matches.withColumn("shortness", -F.col("length")), ["item_id"], order
    ).drop("shortness")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows flagged by :func:`measure_contamination`. Rows sharing an id are each checked on their own text."""
    contaminated = _find_overlaps(
        docs, benchmark, window, shard_bytes, block_bytes
    ).filter("size(spans) > 0")
    return filter_by_keys(
        docs,
        contaminated,
        {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        "left_anti",
    )


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a summary of the benchmark items it matches."""
    return measure_contamination(
        read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
        "array_min(transform(matches, found -> struct(-found.length, found.doc_start AS at))).at AS longest_match_at",
    )
