"""Check physical query plans, since a job that works on small data can still fail at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kerbline.analytics import dashboard, estimates, incidents, maps, response_times
from kerbline.operators import joins
from kerbline.operators.neighbours import find_earlier_neighbours
from kerbline.plans import curation, history, request_table
from kerbline.sources import api_pages, csv_files


@pytest.fixture
def plan_of(spark, odd_city, capsys):
    def explain(job) -> str:
        job(spark, odd_city).explain("formatted")
        return capsys.readouterr().out

    # Disable automatic broadcast joins so only a job's explicit, size-checked broadcasts remain.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in a formatted plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "job, columns",
    [
        (dashboard.run_summary_kpis, ["created_date", "borough"]),
        (dashboard.run_monthly_volume, ["created_date", "borough"]),
        (dashboard.run_top_complaint_types, ["complaint_type", "borough"]),
        (dashboard.run_heat_share, ["complaint_type", "borough"]),
    ],
)
def test_dashboard_counts_scan_two_columns_once(plan_of, job, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job))
    assert re.findall(r"(\w+):", schema) == columns


def test_scans_use_predicate_pushdown_and_partition_pruning(plan_of):
    assert re.search(
        r"PushedFilters:.*Not\(In\(borough", plan_of(dashboard.run_top_complaint_types)
    )
    lookup_plan = plan_of(request_table.run_request_lookup)
    assert re.search(r"PartitionFilters:.*stored_month#\d+ >= 2023-01-01", lookup_plan)
    assert re.search(r"PushedFilters:.*EqualTo\(agency,HSGB\)", lookup_plan)


def test_medians_use_broadcast_join_and_avoid_collecting_groups(plan_of):
    plan = plan_of(response_times.run_median_response_hours)
    assert "BroadcastHashJoin" in plan
    assert not re.search("SortMergeJoin|percentile|collect_list", plan)


def test_cube_explodes_closures_only_to_required_grouping_levels(plan_of):
    plan = plan_of(response_times.run_volume_cube)
    generators = re.findall(
        r"Generate.*\nInput \[\d+\]: (.*)\nArguments: explode\((\w*)", plan
    )
    assert {source for columns, source in generators if "value#" in columns} == {
        "levels"
    }


def test_frequent_locations_use_broadcast_semi_join_without_coalesce(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "coalesce", None)
    assert "BroadcastHashJoin LeftSemi" in plan_of(
        estimates.run_approx_frequent_locations
    )


def test_zip_area_lookup_avoids_shuffle(plan_of):
    assert "hashpartitioning" not in plan_of(maps.run_locate_zip_area)


def test_curation_shuffles_full_rows_once_without_broadcast(plan_of, monkeypatch):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if f"/{curation.CURATED}/" in path:
            writer._df.explain("formatted")
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    shuffles = get_shuffled_columns(plan_of(curation.run_curated_request_table))
    assert sum("descriptor" in columns for columns in shuffles) == 1


def test_sparse_events_are_shuffled_once_without_derived_coordinates(spark, plan_of):
    events_df = spark.range(100).selectExpr(
        "id",
        "if(id % 2 = 0, 'Noise', 'Rats') AS kind",
        "id * 3 AS time",
        "id / 2 AS latitude",
        "id / 3 AS longitude",
    )
    (columns,) = get_shuffled_columns(
        plan_of(lambda *_: find_earlier_neighbours(events_df, 100.0, 10))
    )
    assert columns == {
        "district",
        "box",
        "kind",
        "is_member",
        "time",
        "id",
        "latitude",
        "longitude",
    }


@pytest.mark.parametrize(
    "job",
    [
        api_pages.run_read_api_pages,
        csv_files.run_read_csv_files,
        dashboard.run_overrepresented_types,
        history.run_request_status_history,
        incidents.run_nearby_duplicate_reports,
        incidents.run_repeat_location_episodes,
    ],
)
def test_no_cross_joins_single_partitions_or_python_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan_of(job)
    )
