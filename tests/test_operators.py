"""Test skew-resistant operators against brute-force results, with thresholds lowered to cover every branch."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from kerbline.analytics.incidents import (
    incident_clusters,
    nearby_duplicate_reports,
    run_repeat_location_episodes,
)
from kerbline.operators import joins, keys, skew
from kerbline.operators.components import connected_components
from kerbline.operators.neighbours import find_earlier_neighbours
from kerbline.operators.ordered import (
    compute_id_ranges,
    slice_by_position,
    with_running_total,
)
from kerbline.operators.polygons import with_containing_area
from kerbline.operators.quantiles import exact_quantiles
from kerbline.plans.history import run_request_status_history
from tests.jobs import JOBS_WITH_REFERENCE_SQL
from tests.support import (
    assert_same_rows,
    parse_datetime,
    make_input_df,
    make_requests_df,
    collect_sorted_rows,
    run_reference_sql,
)


def find_components_naive(edges) -> set[frozenset]:
    """Return the connected components of an edge list using naive set merging."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


@pytest.mark.parametrize(
    "max_bucket_rows, broadcast_bytes", [(1_000_000, 2**20), (2, 0)]
)
def test_exact_quantiles(spark, monkeypatch, max_bucket_rows, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    values = {
        "spread": [rng.randrange(2**44) for _ in range(1000)],
        "crowded": [2**40 + rng.randrange(500) for _ in range(1001)],
        "far apart": [0, 2**44],
        "negative": [-(2**35), -1, -1, 0, 5, 2**50],
        "equal": [7] * 50,
        None: [3],
    }
    quantiles = {"low": 0, "median": 0.5, "p90": 0.9, "p99": 0.99, "high": 1}
    df = spark.createDataFrame(
        [(name, v) for name, group in values.items() for v in group],
        "name string, v bigint",
    )
    result_df = exact_quantiles(df, ["name"], "v", quantiles, max_bucket_rows)
    actual = {name: stats for name, *stats in result_df.collect()}
    assert actual.keys() == values.keys()
    for name, group in values.items():
        assert actual[name] == pytest.approx(
            [len(group), *np.quantile(group, list(quantiles.values()))], rel=1e-14
        )


def test_running_totals_over_full_bigint_id_range(spark):
    rng = random.Random(0)
    ids = sorted(
        {-(2**63), 2**63 - 1}
        | {rng.randrange(-(2**bits), 2**bits) for bits in range(63) for _ in range(4)}
    )
    rows = [(rng.randrange(2), row_id, rng.randrange(10)) for row_id in ids]
    expected = [
        (
            *row,
            sum(
                amount
                for run, row_id, amount in rows
                if run == row[0] and row_id <= row[1]
            ),
        )
        for row in rows
    ]
    df = spark.createDataFrame(rows, "run bigint, id bigint, amount bigint")
    assert_same_rows(
        collect_sorted_rows(
            with_running_total(df, "total", "amount", "id", by=["run"])
        ),
        expected,
    )


@pytest.mark.parametrize(
    "start", [1, 65_536, 65_537, 131_073, 199_998, 200_001, 10**12]
)
def test_slice_by_position_at_any_offset(spark, start):
    df = spark.range(-131_072, 268_928, 2)
    expected = [
        (position, -131_072 + 2 * (position - 1))
        for position in range(start, min(start + 5, 200_001))
    ]
    assert collect_sorted_rows(slice_by_position(df, "id", start, 5)) == expected


def test_id_ranges_cover_all_ids_once(spark):
    ids = [2**63 - 1 - offset for offset in range(10)] + list(range(20))
    ranges = compute_id_ranges(
        spark.createDataFrame([(row_id,) for row_id in ids], "id bigint"), "id", 4
    )
    assert 1 < len(ranges) <= 4
    assert all(
        sum(first <= row_id <= last for first, last in ranges) == 1 for row_id in ids
    )
    assert compute_id_ranges(spark.range(0), "id", 3) == []


@pytest.mark.parametrize(
    "max_keys, narrowed", [(4, [-7, 3, 6]), (3, [-7, 3, 6]), (2, [*range(-7, 7)])]
)
def test_batch_key_filter_uses_exact_keys_or_key_blocks(
    spark, monkeypatch, max_keys, narrowed
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", max_keys)
    key_filter = keys.BatchKeyFilter(
        spark.createDataFrame([(-7,), (3,), (3,), (6,), (None,)], "id bigint"), "id"
    )
    target_df = spark.range(-20, 20)
    assert [
        key for (key,) in collect_sorted_rows(key_filter.narrow(target_df))
    ] == narrowed
    assert [
        key for (key,) in collect_sorted_rows(key_filter.remove_from(target_df))
    ] == sorted(set(range(-20, 20)) - {-7, 3, 6})


def test_batch_key_filter_stays_selective_with_one_old_key(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 500)
    key_filter = keys.BatchKeyFilter(
        spark.range(99_000, 100_000).union(spark.range(1)), "id"
    )
    assert 1001 <= key_filter.narrow(spark.range(100_000)).count() < 1500


def test_low_and_high_outlier_keys_do_not_widen_key_blocks(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 500)
    outliers_df = spark.createDataFrame([(7,), (2**63 - 1,)], "id bigint")
    key_filter = keys.BatchKeyFilter(
        spark.range(990_000, 1_000_000).union(outliers_df), "id"
    )
    assert 10_001 <= key_filter.narrow(spark.range(1_000_000)).count() < 10_200


def test_split_hot_groups_isolates_all_rows_of_hot_key(spark):
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id) AS key")
    normal_df, hot_df = skew.split_hot_groups(df, ["key"])
    assert hot_df.filter("key = -1").count() == 10_000 and hot_df.count() < 10_100
    assert normal_df.count() + hot_df.count() == 30_000
    assert skew.split_hot_groups(spark.range(30_000), ["id"])[1] is None


@pytest.mark.parametrize(
    "job", [run_repeat_location_episodes, run_request_status_history]
)
@pytest.mark.parametrize(
    "min_hot_rows", [0, 30], ids=["all groups hot", "some groups hot"]
)
def test_skew_handling_matches_reference_sql(
    spark, odd_city, monkeypatch, min_hot_rows, job
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    assert_same_rows(
        collect_sorted_rows(job(spark, odd_city)),
        run_reference_sql(JOBS_WITH_REFERENCE_SQL[job], odd_city)[1],
    )


@pytest.mark.parametrize("min_edges_per_task", [10_000, 100])
def test_connected_components_of_chains_and_hubs(spark, min_edges_per_task):
    rng = random.Random(0)
    interleaved_chains = [(node, node + 40) for node in range(800)]
    hub_edges = [(-(2**63), 2**63 - 1 - spoke) for spoke in range(400)]
    random_edges = [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(250)
    ]
    edges = [*interleaved_chains, *hub_edges, *random_edges, (5000, 5000)]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), min_edges_per_task
    ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_components_naive(edges))
    )


def make_dense_reports() -> list[dict]:
    """Build reports with exact duplicates, a hotspot, a dense antimeridian cluster and a chain spaced 90 m apart."""
    rng = random.Random(0)
    start = parse_datetime("2024-01-01")
    minute = parse_datetime("2024-01-01 00:01") - start
    events = [(31.2, -44.0, start)] * 200
    events += [
        (31.2005, -44.0, start + rng.randrange(600) * minute) for _ in range(300)
    ]
    for _ in range(700):
        longitude = (rng.uniform(-0.004, 0.004) + 360) % 360 - 180
        events.append(
            (
                rng.uniform(-0.004, 0.004),
                longitude,
                start + rng.randrange(20) * 15 * minute,
            )
        )
    events += [
        (40 + step * 0.00081, 3.0, start + step * 119 * minute) for step in range(40)
    ]
    rng.shuffle(events)
    return [
        {
            "unique_key": key,
            "complaint_type": "Noise",
            "latitude": y,
            "longitude": x,
            "created_date": timestamp,
        }
        for key, (y, x, timestamp) in enumerate(events, start=-100)
    ]


def haversine_metres(point_a: dict, point_b: dict) -> float:
    y1, x1, y2, x2 = (
        math.radians(row[axis])
        for row in (point_a, point_b)
        for axis in ("latitude", "longitude")
    )
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def find_linked_pairs(reports: list[dict]) -> list[tuple]:
    """Return (later key, earlier key, seconds, metres) for pairs within 2 hours and 100 m, earliest match first."""
    sorted_reports = sorted(
        reports, key=lambda row: (row["created_date"], row["unique_key"])
    )
    return [
        (later["unique_key"], earlier["unique_key"], seconds, metres)
        for earlier, later in itertools.combinations(sorted_reports, 2)
        if (
            seconds := (later["created_date"] - earlier["created_date"]).total_seconds()
        )
        <= 7200
        and (metres := haversine_metres(earlier, later)) <= 100
    ]


def test_nearby_duplicates_match_brute_force_on_dense_data(spark):
    reports = make_dense_reports()
    matches_by_key = defaultdict(list)
    for key, *match in find_linked_pairs(reports):
        matches_by_key[key].append(match)
    result = {
        row.unique_key: row
        for row in nearby_duplicate_reports(make_requests_df(spark, reports)).collect()
    }
    assert result.keys() == matches_by_key.keys()
    for key, row in result.items():
        original_key, seconds, metres = matches_by_key[key][0]
        assert (row.original_key, row.candidates, row.gap_seconds) == (
            original_key,
            len(matches_by_key[key]),
            seconds,
        )
        assert row.distance_m == pytest.approx(metres, abs=1e-6)


def test_incident_clusters_match_brute_force_on_dense_data(spark):
    reports = make_dense_reports()
    created_by_key = {row["unique_key"]: row["created_date"] for row in reports}
    incidents = find_components_naive(
        [
            *(pair[:2] for pair in find_linked_pairs(reports)),
            *zip(created_by_key, created_by_key),
        ]
    )
    expected = [
        (key, min(group), len(group), min(map(created_by_key.get, group)))
        for group in incidents
        for key in group
    ]
    assert_same_rows(
        collect_sorted_rows(incident_clusters(make_requests_df(spark, reports))),
        expected,
    )


def test_dense_time_bucket_matches_sparse_previous_bucket_as_one_group(spark):
    events_df = spark.range(1002).selectExpr(
        "id",
        "'Noise' AS kind",
        "if(id < 2, 39L, 40L) AS time",
        "31.2D AS latitude",
        "-44D AS longitude",
    )
    neighbour_groups_df = find_earlier_neighbours(events_df, 100.0, 10).filter(
        "earliest.id < 2"
    )
    actual = collect_sorted_rows(
        neighbour_groups_df.selectExpr("event.id", "earliest.id AS earliest", "size")
    )
    assert actual == [(1, 0, 1), *((event_id, 0, 2) for event_id in range(2, 1002))]


def test_self_intersecting_polygon_follows_even_odd_rule(spark):
    star = [
        {
            "latitude": math.cos(0.8 * math.pi * n),
            "longitude": math.sin(0.8 * math.pi * n),
        }
        for n in range(5)
    ]
    areas_df = make_input_df(spark, "zip_areas", [{"zip": "00001", "boundary": star}])
    cases = [
        ("tip", 0.8, 0.0),
        ("core", 0.0, 0.0),
        ("notch", -0.7, 0.0),
        ("far", 50.0, 50.0),
    ]
    points_df = spark.createDataFrame(
        cases, "name string, latitude double, longitude double"
    )
    actual = dict(
        with_containing_area(points_df, areas_df, ["zip"])
        .select("name", "area.zip")
        .collect()
    )
    assert actual == {"tip": "00001", "core": None, "notch": None, "far": None}
