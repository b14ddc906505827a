"""Deduplication and filtering by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2**22


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the full row with the lowest ``order``.

    Uses an aggregation rather than a window, so each task shuffles only one row per key
    regardless of the number of duplicates.
    """
    return _deduplicate_by_key(rows, key, order, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the full row with the highest ``order``."""
    return _deduplicate_by_key(rows, key, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("chosen")
    )
    return deduplicated.select(
        *(name if name in key else f"chosen.{name}" for name in rows.columns)
    )


class BatchKeyFilter:
    """A size-bounded summary of a batch's bigint keys, used to filter a large table without shuffling it.

    A small batch is represented by its exact keys. A larger one is represented by the blocks of consecutive keys
    it occupies, sized just wide enough to fit the broadcast limit. Keys increase roughly with time, so a batch
    occupies few blocks, an outlier key adds only one, and Parquet statistics prune files outside its key range.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._key = key
        self._keys = batch.select(key).dropna()
        min_key, max_key, key_count = self._keys.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()
        self._shift = 0 if key_count <= MAX_BROADCAST_KEYS else self._narrowest_shift()
        self._in_range = F.col(key).between(F.lit(min_key), F.lit(max_key))
        block_id = F.shiftright(key, self._shift)
        self._blocks = F.broadcast(
            self._keys.select(block_id.alias("key_block")).distinct()
        )
        self._in_block = block_id == F.col("key_block")

    def _narrowest_shift(self) -> int:
        """Return the smallest candidate bit shift whose block count fits the broadcast limit.

        One pass approximates the distinct block count for every shift, and an exact count confirms the choice.
        """
        shifts = range(0, 64, 3)
        block_ids = [F.shiftright(self._key, shift) for shift in shifts]
        approx_counts = self._keys.agg(*map(F.approx_count_distinct, block_ids)).first()
        return next(
            shift
            for shift, block_id, approx_count in zip(shifts, block_ids, approx_counts)
            if approx_count <= MAX_BROADCAST_KEYS
            and self._keys.select(block_id).distinct().count() <= MAX_BROADCAST_KEYS
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch. The result may include false positives."""
        return table.filter(self._in_range).join(
            self._blocks, self._in_block, "left_semi"
        )

    def remove_from(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the batch. Only rows in matching blocks are shuffled."""
        unmatched = table.join(
            self._blocks, self._in_block & self._in_range, "left_anti"
        )
        if not self._shift:
            return unmatched
        return unmatched.unionByName(
            self.narrow(table).join(self._keys, self._key, "left_anti")
        )
