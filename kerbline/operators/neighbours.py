"""Spatiotemporal neighbour search: find the recent, nearby events for each event without enumerating all pairs.

Events are assigned to space-time boxes, and each event probes the few boxes within its search range. Sparse
boxes are compared pairwise. For a dense box, only its bounds are checked: a box fully in range is aggregated
into one row, a box fully out of range is pruned, and any other box is split and probed again. A million
reports from one address therefore produce only a few dozen rows each, and the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import arc_to_chord_m, to_ecef
from kerbline.operators.joins import (
    broadcast_if_small,
    prepare_lookup_table,
    total_bytes,
)
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics

_AXES = ("x", "y", "z")
_BOX_KEY_COLUMNS = ["box", "kind"]
_POINT_STRUCT_SQL = "struct(time, id, latitude, longitude, x, y, z)"

# Initial box size in radii and time windows, chosen so that an event probes fewer than two boxes on average.
_RADII_PER_BOX = 16
_WINDOWS_PER_BOX = 4
_SPLITS_PER_AXIS = 4
_TIME_SPLITS = 32

# A box next to a hotspot also counts as dense once its probe count exceeds this multiple of the leaf size.
_PROBES_PER_MEMBER = 4
# Boxes share a "district" partition key if their four cell indices differ only in these bits.
_LOCAL_CELL_MASK = 0x0007_0007_0007_0007


def find_earlier_neighbours(
    events: DataFrame, radius_m: float, window: int, leaf_size: int = 64
) -> DataFrame:
    """Find each event's earlier events of the same kind within ``window`` and ``radius_m``.

    ``events`` must have a unique bigint ``id``, a ``kind``, a bigint ``time``, ``latitude`` and ``longitude``.
    When times are equal, the event with the lower id counts as earlier.

    Neighbours are returned in disjoint groups: one row per ``event`` and group, with the group's ``size`` and
    ``earliest`` member. ``event`` and ``earliest`` are structs of time, id, latitude, longitude, x, y and z.
    All members of a group are also within ``window`` and ``radius_m`` of each other.
    """
    search_range = _Reach(arc_to_chord_m(radius_m), window)
    points = events.filter("kind IS NOT NULL").withColumns(
        to_ecef("latitude", "longitude")
    )
    members = points.withColumn("box", search_range.own_box()).selectExpr(
        *_BOX_KEY_COLUMNS, f"{_POINT_STRUCT_SQL} AS member"
    )
    probes = search_range.in_reachable_boxes(points).withColumn(
        "is_member", F.col("box") == search_range.own_box()
    )

    is_dense = F.expr(
        f"count_if(is_member) > {leaf_size} OR count(*) > {_PROBES_PER_MEMBER * leaf_size}"
    )
    dense_boxes = (
        probes.groupBy(*_BOX_KEY_COLUMNS)
        .agg(is_dense.alias("is_crowded"))
        .filter("is_crowded")
        .select(*_BOX_KEY_COLUMNS)
    )
    dense_boxes, dense_bytes = checkpoint_with_metrics(
        dense_boxes, total_bytes(dense_boxes)
    )
    if not dense_bytes:
        return _match_in_sparse_boxes(search_range, probes)
    dense_boxes = broadcast_if_small(dense_boxes, dense_bytes)
    sparse_matches = _match_in_sparse_boxes(
        search_range, probes.join(dense_boxes, _BOX_KEY_COLUMNS, "left_anti")
    )
    # Dense boxes tend to be concentrated in a few files, so repartition by id before the rows fan out.
    num_partitions = events.sparkSession.sparkContext.defaultParallelism
    members = members.join(dense_boxes, _BOX_KEY_COLUMNS, "left_semi").selectExpr(
        "box AS parent", "*"
    )
    members = checkpoint_rows(members.repartition(num_partitions, "member.id"))
    probes = probes.join(dense_boxes, _BOX_KEY_COLUMNS, "left_semi").selectExpr(
        *_BOX_KEY_COLUMNS, f"{_POINT_STRUCT_SQL} AS event"
    )
    probes = checkpoint_rows(probes.repartition(num_partitions, "event.id"))
    return reduce(
        DataFrame.union,
        _search_dense_boxes(search_range, probes, members, leaf_size),
        sparse_matches,
    )


def _match_in_sparse_boxes(search_range: "_Reach", probes: DataFrame) -> DataFrame:
    """Match events pairwise within sparse boxes. A box's probes include its members, so one shuffle is enough.

    Nearly all events pass through this shuffle. To keep it small, x, y and z are dropped and rows are partitioned
    by district, so an event's probes stay adjacent and compress well. A district has few boxes, each with few probes.
    """
    box_window = Window.partitionBy("district", *_BOX_KEY_COLUMNS)
    district = F.expr(f"box & ~{_LOCAL_CELL_MASK}L AS district")
    pairs = (
        probes.select(
            district,
            *_BOX_KEY_COLUMNS,
            "is_member",
            "time",
            "id",
            "latitude",
            "longitude",
        )
        .repartition("district", "kind")
        .sortWithinPartitions("district", *_BOX_KEY_COLUMNS)
        .withColumns(to_ecef("latitude", "longitude"))
        .selectExpr(
            "district", *_BOX_KEY_COLUMNS, "is_member", f"{_POINT_STRUCT_SQL} AS event"
        )
        .withColumn(
            "members",
            F.collect_list(F.expr("if(is_member, event, NULL)")).over(box_window),
        )
        .selectExpr("event", "explode(members) AS member")
    )
    return search_range.neighbours_among(pairs)


def _search_dense_boxes(
    search_range: "_Reach", probes: DataFrame, members: DataFrame, leaf_size: int
) -> Iterator[DataFrame]:
    """Yield neighbour groups from dense boxes, subdividing level by level until every probe is resolved."""
    is_leaf = F.col("size") <= leaf_size
    while True:
        boxes = prepare_lookup_table(_compute_box_bounds(members))
        candidates = search_range.visit(probes, boxes)
        yield candidates.filter("all_near AND all_recent").select(
            "event", "size", "earliest"
        )
        unresolved = candidates.filter("NOT (all_near AND all_recent)").drop("earliest")
        unresolved, min_size, max_size = checkpoint_with_metrics(
            unresolved, F.min("size"), F.max("size")
        )
        if min_size and min_size <= leaf_size:
            leaf_members = members.join(
                boxes.filter(is_leaf), _BOX_KEY_COLUMNS, "left_semi"
            )
            yield search_range.compare(unresolved.filter(is_leaf), leaf_members)
        if (max_size or 0) <= leaf_size:
            return
        probes = unresolved.filter(~is_leaf)
        members = checkpoint_rows(_split_boxes(members, boxes, probes))


class _Reach:
    """Distance and time predicates of the search range, for individual points and for bounding boxes."""

    def __init__(self, chord_m: float, window: int):
        self._chord = f"{chord_m!r}D"
        self._window = window

    def own_box(self) -> Column:
        return _encode_box_id([*map(self._cell, _AXES), self._slab("time")])

    def in_reachable_boxes(self, points: DataFrame) -> DataFrame:
        cell_ranges = {
            axis: [self._cell(f"{axis} {sign} 1.001 * {self._chord}") for sign in "-+"]
            for axis in _AXES
        }
        cell_ranges["time"] = [self._slab(f"time - {self._window}"), self._slab("time")]
        for name, (first, last) in cell_ranges.items():
            points = points.withColumn(
                f"cell_{name}", F.expr(f"explode(sequence({first}, {last}))")
            )
        return points.withColumn(
            "box", _encode_box_id([f"cell_{name}" for name in cell_ranges])
        )

    def compare(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Compare probes pairwise with the members of leaf boxes."""
        return self.neighbours_among(
            probes.select(*_BOX_KEY_COLUMNS, "event").join(members, _BOX_KEY_COLUMNS)
        )

    def neighbours_among(self, pairs: DataFrame) -> DataFrame:
        """Return a group of size 1 for each pair whose ``member`` is an earlier neighbour of its ``event``."""
        is_near = self._is_short("member.{axis} - event.{axis}")
        matches = pairs.filter(
            f"member.time >= event.time - {self._window} AND member < event AND {is_near}"
        )
        return matches.selectExpr("event", "1L AS size", "member AS earliest")

    def visit(self, probes: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join each box's probes to the bounds of its child boxes and prune the children that are out of range."""
        any_near = self._is_short(
            "greatest(low_{axis} - event.{axis}, event.{axis} - high_{axis}, 0D)"
        )
        all_near = self._is_short(
            "greatest(event.{axis} - low_{axis}, high_{axis} - event.{axis})"
        )
        is_compact = self._is_short("high_{axis} - low_{axis}")
        return (
            probes.selectExpr("box AS parent", "kind", "event")
            .join(boxes, ["parent", "kind"])
            .filter(
                f"latest.time >= event.time - {self._window} AND earliest < event AND {any_near}"
            )
            .selectExpr(
                *_BOX_KEY_COLUMNS,
                "event",
                "size",
                "earliest",
                f"{all_near} AND {is_compact} AS all_near",
                f"earliest.time >= event.time - {self._window} AND latest < event AS all_recent",
            )
        )

    def _cell(self, metres: str) -> str:
        return f"floor(({metres}) / ({_RADII_PER_BOX} * greatest({self._chord}, 1)))"

    def _slab(self, time: str) -> str:
        return f"({time}) div {_WINDOWS_PER_BOX * max(self._window, 1)}"

    def _is_short(self, component_template: str) -> str:
        """Build a SQL predicate that checks whether a vector, given as a per-axis template, is within the radius."""
        components = [component_template.format(axis=axis) for axis in _AXES]
        return f"{' + '.join(f'({component}) * ({component})' for component in components)} <= {self._chord} * {self._chord}"


def _encode_box_id(cells: Sequence[str]) -> Column:
    """Pack four cell indices into one box id. Distant cells may collide, which only makes the box larger."""
    return F.expr(
        " | ".join(
            f"shiftleft(({cell}) & 65535, {16 * i})" for i, cell in enumerate(cells)
        )
    )


def _compute_box_bounds(members: DataFrame) -> DataFrame:
    return members.groupBy("parent", *_BOX_KEY_COLUMNS).agg(
        F.count("*").alias("size"),
        F.min("member").alias("earliest"),
        F.max("member").alias("latest"),
        *(F.min(f"member.{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"member.{axis}").alias(f"high_{axis}") for axis in _AXES),
    )


def _split_boxes(members: DataFrame, boxes: DataFrame, probes: DataFrame) -> DataFrame:
    """Split each box that still has probes by space or by time, whichever has more unresolved probes."""

    def bin_index_sql(value: str, low: str, high: str, num_bins: int) -> str:
        return f"least(floor(coalesce(try_divide({value} - {low}, double({high} - {low})), 0) * {num_bins}), {num_bins - 1})"

    space_bin = " + ".join(
        f"{bin_index_sql(f'member.{axis}', f'low_{axis}', f'high_{axis}', _SPLITS_PER_AXIS)} * {_SPLITS_PER_AXIS**i}"
        for i, axis in enumerate(_AXES)
    )
    time_bin = bin_index_sql(
        "member.time", "earliest.time", "latest.time", _TIME_SPLITS
    )
    id_bin = bin_index_sql(
        "member.id", "cast(earliest.id AS decimal(20,0))", "latest.id", _TIME_SPLITS
    )
    child_index = f"CASE WHEN by_space THEN {space_bin} WHEN earliest.time < latest.time THEN {time_bin} ELSE {id_bin} END"

    split_modes = probes.groupBy(*_BOX_KEY_COLUMNS).agg(
        F.expr("count_if(NOT all_near) > count_if(NOT all_recent) AS by_space")
    )
    return members.join(
        prepare_lookup_table(boxes.drop("parent").join(split_modes, _BOX_KEY_COLUMNS)),
        _BOX_KEY_COLUMNS,
    ).selectExpr(
        "box AS parent",
        f"struct(earliest.id AS origin, {child_index} AS part) AS box",
        "kind",
        "member",
    )
