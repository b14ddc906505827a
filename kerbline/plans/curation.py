"""Build one analysis-ready table from stored and staged requests, without modifying the request table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.analytics.incidents import incident_clusters
from kerbline.analytics.maps import locate_zip_area
from kerbline.functions.parsing import is_unset, parse_key
from kerbline.functions.rules import has_known_borough
from kerbline.functions.times import month_of
from kerbline.operators.cleaning import clean
from kerbline.operators.joins import join_null_safe
from kerbline.operators.keys import first_per_key
from kerbline.plans.request_table import REQUESTS, create_scratch_store
from kerbline.quality.repair import repair_shifted_rows
from kerbline.schema import COLUMNS, KEY
from kerbline.sources.scratch import checkpoint_with_metrics, spooled
from kerbline.sources.store import Store
from kerbline.sources.tables import read_borough_names, read_table

CURATED = "curated_requests"
CURATION_QUARANTINE = "curation_quarantine"

# Number of requests that one task can sort without spilling.
_REQUESTS_PER_TASK = 500_000


def curate(
    store: Store, staged: DataFrame, boroughs: Sequence[str], zip_areas: DataFrame
) -> DataFrame:
    """Overwrite the curated table with the stored requests plus new staged requests, and return it.

    Shifted rows are repaired first. Stored rows take precedence, and new keys are deduplicated by lowest ``row_no``;
    ``origin`` is 'stored', 'intact' or 'repaired'. Unknown boroughs are filled from the zip area containing the
    coordinates and flagged with ``borough_filled``. Repeated reports share an ``incident_key``; other requests use
    their own key. Unrepairable or keyless rows overwrite the quarantine table, with their raw values and a reason.
    """
    reason = (
        F.when(F.col("repair") == "unresolved", "unresolved")
        .when(is_unset(KEY), "no_key")
        .when(parse_key(KEY).isNull(), "bad_key")
    )
    repaired = repair_shifted_rows(staged, boroughs, zip_areas).withColumn(
        "reason", reason
    )
    valid = clean(repaired.filter("reason IS NULL")).selectExpr(
        *COLUMNS, "repair AS origin", "row_no"
    )
    with store.transaction() as transaction:
        transaction.replace(CURATION_QUARANTINE, repaired.filter("reason IS NOT NULL"))
        unmatched = first_per_key(valid, [KEY], ["row_no"]).join(
            transaction.matching(REQUESTS, valid), KEY, "left_anti"
        )
        with spooled(unmatched.drop("row_no")) as new_rows:
            requests = (
                transaction.read(REQUESTS)
                .selectExpr(*COLUMNS, "'stored' AS origin")
                .unionByName(new_rows)
            )
            curated = _enrich_requests(requests, zip_areas)
            transaction.ensure(
                CURATED, dict(curated.dtypes), key=[KEY], month_column="created_date"
            )
            transaction.replace(CURATED, curated, rebalance=False)
    return transaction.read(CURATED)


def _enrich_requests(requests: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Fill in boroughs, add incident keys, and return the requests partitioned by month for writing.

    A join would shuffle full request rows by key, and the write would shuffle them again by month. Instead,
    enrichment values are unioned in as separate rows, shuffled to the request's output partition and merged there.
    """
    located = locate_zip_area(
        requests.filter(~has_known_borough()), zip_areas, dated=True
    )
    inferred_boroughs = located.select(KEY, "created_date", "area_borough").dropna(
        subset=[KEY, "area_borough"]
    )
    incidents = incident_clusters(requests, dated=True)
    repeat_reports = incidents.select(KEY, "created_date", "incident_key").filter(
        f"incident_key != {KEY}"
    )
    combined = requests.unionByName(
        inferred_boroughs, allowMissingColumns=True
    ).unionByName(repeat_reports, allowMissingColumns=True)
    request_window = Window.partitionBy("task", KEY)
    return (
        _repartition_by_month(combined, requests)
        .withColumns(
            {
                name: F.max(name).over(request_window)
                for name in ("area_borough", "incident_key")
            }
        )
        .filter("origin IS NOT NULL")
        .withColumn("borough", F.coalesce("area_borough", "borough"))
        .selectExpr(
            *requests.columns,
            "area_borough IS NOT NULL AS borough_filled",
            f"coalesce(incident_key, {KEY}) AS incident_key",
        )
    )


def _repartition_by_month(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Repartition rows by a ``task`` ID derived from their month and key.

    Requests are ordered by month, nulls first, and divided into equal ranges, one per partition.
    Low-volume months therefore share a partition, while a high-volume month spans several.
    """
    month = month_of("created_date")
    month_counts, total = checkpoint_with_metrics(
        requests.groupBy(month.alias("month")).count(), F.sum("count")
    )
    total = total or 1
    num_partitions = max(
        math.ceil(total / _REQUESTS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # The broadcast and global window see only one row per calendar month, regardless of request volume.
    month_counts = F.broadcast(
        month_counts.withColumn(
            "month_end", F.sum("count").over(Window.orderBy("month"))
        )
    )
    position_expr = f"month_end - count + pmod(xxhash64({KEY}), count)"
    return (
        join_null_safe(rows.withColumn("month", month), month_counts, ["month"])
        .selectExpr(
            *rows.columns,
            f"int(({position_expr}) * {num_partitions} div {total}) AS task",
        )
        .repartitionById(num_partitions, "task")
    )


def run_curated_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored and staged requests, with shifted rows repaired, boroughs filled in and incident keys added."""
    staged = read_table(spark, data_dir, "staged_rows")
    zip_areas = read_table(spark, data_dir, "zip_areas")
    return curate(
        create_scratch_store(spark, data_dir),
        staged,
        read_borough_names(spark, data_dir),
        zip_areas,
    )
