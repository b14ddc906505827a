"""Skew detection: separate the groups that are too large for a window function to process in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 2000
_BUCKET_BITS = 14
_HOT_BUCKET_FACTOR = 4


def split_hot_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups (None if there are none). No group spans both outputs.

    Counting by group key would shuffle as much data as the downstream work. Instead, rows are counted in a
    fixed number of hash buckets, and every group in a bucket with several times the mean count is treated as hot.
    """
    bucket = F.shiftright(F.xxhash64(*by), 64 - _BUCKET_BITS)
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    large_buckets = (
        f"collect_list(if(count > {MIN_HOT_ROWS}, struct(bucket, count), NULL))"
    )
    total, candidates = bucket_counts.selectExpr("sum(count)", large_buckets).first()
    hot_buckets = [
        bucket_id
        for bucket_id, size in candidates
        if size > _HOT_BUCKET_FACTOR * total / 2**_BUCKET_BITS
    ]
    if not hot_buckets:
        return rows, None
    is_hot = bucket.isin(hot_buckets)
    return rows.filter(~is_hot), rows.filter(is_hot)
