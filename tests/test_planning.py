"""Test distance-based plans against brute-force results, including co-located venues and distant outliers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    Point,
    assert_same_rows,
    create_business_df,
    collect_sorted_rows,
    table,
)
from venuescout.plans import planning
from venuescout.queries import venues as queries


class Venue(NamedTuple):
    objectid: str
    bin: str
    name: str
    point: Point
    is_anchor: bool


def _random_points(
    rng: random.Random, count: int, x: float, y: float, spread: float
) -> list[Point]:
    return [
        (x + rng.uniform(-spread, spread), y + rng.uniform(-spread, spread))
        for _ in range(count)
    ]


def _generate_venues() -> list[Venue]:
    rng = random.Random(11)
    points = [
        *_random_points(rng, 90, -74.0, 40.7, 0.004),
        *_random_points(rng, 40, -74.0005, 40.7, 0.0002),
        *[(-74.0, 40.7)] * 50,
        *[(-73.0, 41.24 + i * 0.0008) for i in range(25)],
        *[
            (179.9999, 10.0),
            (-179.9998, 10.0),
            (0.0, 89.9999),
            (170.0, 89.9998),
            (20.0, -30.0),
        ],
    ]
    anchor_indices = {3, 60, 180}
    shared_bin_indices = {
        i for i, (x, _) in enumerate(points) if i % 3 == 0 or x == -73.0
    } - anchor_indices
    return [
        Venue(
            str(i),
            "shared" if i in shared_bin_indices else str(i),
            f"Hall {i}",
            point,
            i in anchor_indices,
        )
        for i, point in enumerate(points)
    ]


VENUES = _generate_venues()


def _create_venues_df(spark, venues: list[Venue]):
    rows = [(*venue[:3], *venue.point) for venue in venues] + [
        ("unplaced", "3", "No Centroid", None, None)
    ]
    return table(
        spark,
        "objectid string, bin string, name string, longitude double, latitude double",
        rows,
    )


def _find_neighbors_within(
    venues: list[Venue], radius_m: float
) -> dict[str, list[str]]:
    return {
        a.objectid: [
            b.objectid
            for b in venues
            if a is not b and brute_force.haversine_meters(a.point, b.point) <= radius_m
        ]
        for a in venues
    }


def _expected_nearest_neighbors(venues: list[Venue]) -> list[tuple]:
    rows = []
    for a in venues:
        neighbors = sorted(
            (brute_force.haversine_meters(a.point, b.point), b.objectid, b.name)
            for b in venues
            if b.bin != a.bin
        )
        rows += [
            (a.objectid, rank, key, name, distance)
            for rank, (distance, key, name) in enumerate(neighbors[:5], start=1)
        ]
    return rows


def _expected_shortest_paths(venues: list[Venue]) -> list[tuple]:
    adjacency = _find_neighbors_within(venues, 100)
    paths = frontier = {
        venue.objectid: (0, venue.objectid) for venue in venues if venue.is_anchor
    }
    while frontier:
        candidate_paths = sorted(
            ((hops + 1, anchor), b)
            for a, (hops, anchor) in frontier.items()
            for b in adjacency[a]
        )
        frontier = {
            key: path for path, key in reversed(candidate_paths) if key not in paths
        }
        paths = paths | frontier
    return [(key, *paths.get(key, (None, None))) for key in adjacency]


def _expected_selections(venues: list[Venue], points: list[Point]) -> list[tuple]:
    coverage = {
        v: {
            i
            for i, point in enumerate(points)
            if brute_force.haversine_meters(v.point, point) <= 250
        }
        for v in venues
    }
    covered, rows = set(), []
    for rank in range(1, 11):
        best = min(
            venues, key=lambda venue: (-len(coverage[venue] - covered), venue.objectid)
        )
        if newly_covered := coverage[best] - covered:
            covered |= newly_covered
            rows.append(
                (rank, best.objectid, best.name, len(newly_covered), len(covered))
            )
    return rows


def test_nearest_venues(spark, at_any_size):
    assert_same_rows(
        planning.nearest_venues(_create_venues_df(spark, VENUES)),
        _expected_nearest_neighbors(VENUES),
        1e-6,
    )


def test_fewer_than_five_neighbors(spark):
    venues = VENUES[-5:-1]
    assert_same_rows(
        planning.nearest_venues(_create_venues_df(spark, venues)),
        _expected_nearest_neighbors(venues),
        1e-6,
    )


def test_art_walks(spark, at_any_size):
    anchors_df = table(
        spark, "bin string", [(venue.bin,) for venue in VENUES if venue.is_anchor]
    )
    assert_same_rows(
        planning.art_walks(_create_venues_df(spark, VENUES), anchors_df),
        _expected_shortest_paths(VENUES),
    )


def test_clusters(spark, at_any_size):
    adjacency = _find_neighbors_within(VENUES, 50)
    core_ids = {key for key, neighbors in adjacency.items() if len(neighbors) >= 3}
    core_labels = brute_force.connected_components(
        (a, b) for a in core_ids for b in [a, *adjacency[a]] if b in core_ids
    )
    labels = {
        key: min(
            (
                core_labels[neighbor]
                for neighbor in [key, *adjacency[key]]
                if neighbor in core_ids
            ),
            default=None,
        )
        for key in adjacency
    }
    cluster_sizes = Counter(labels.values())
    expected = [
        (
            (key, "core" if key in core_ids else "border", label, cluster_sizes[label])
            if label
            else (key, "noise", None, None)
        )
        for key, label in labels.items()
    ]
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(planning.clusters(_create_venues_df(spark, VENUES)), expected)


def _generate_businesses() -> list[dict]:
    rng = random.Random(12)
    points = [
        *_random_points(rng, 150, -74.0, 40.7, 0.006),
        *[(-74.001, 40.7005)] * 80,
        (-73.0, 41.25),
        (180.0, 10.0),
    ]
    subcategories = ["cafe", "Cafe", "bank", None]
    return [
        {
            "source_id": str(i),
            "geometry": point,
            "subcategory": rng.choice(subcategories),
        }
        for i, point in enumerate(points)
    ]


def test_count_nearby_businesses(spark, at_any_size):
    rows = _generate_businesses()
    expected = []
    for venue in VENUES:
        subcategories = [
            row["subcategory"]
            for row in rows
            if brute_force.haversine_meters(venue.point, row["geometry"]) <= 150
        ]
        expected.append(
            (
                venue.objectid,
                len(subcategories),
                subcategories.count("cafe"),
                len(set(subcategories) - {None}),
            )
        )
    businesses_df = create_business_df(
        spark, [*rows, {"geometry": None}, {"geometry": (286.0, 40.7)}]
    )
    assert_same_rows(
        planning.count_nearby_businesses(
            _create_venues_df(spark, VENUES), businesses_df
        ),
        expected,
    )


@pytest.mark.parametrize("shortlist", [20, 2_000])
def test_exhibition_sites_do_not_depend_on_shortlist_size(spark, shortlist):
    rows = _generate_businesses()
    candidates_df = create_business_df(spark, rows + rows[:9])
    selected_df = planning.select_exhibition_sites(
        _create_venues_df(spark, VENUES), candidates_df, shortlist=shortlist
    )
    assert_same_rows(
        selected_df, _expected_selections(VENUES, [row["geometry"] for row in rows])
    )


def _assert_territories(result_df, points: list[Point]) -> None:
    rows = collect_sorted_rows(result_df)
    assert sorted(row[1:3] for row in rows) == sorted(points)
    coords = np.array([row[1:3] for row in rows]) * planning.TERRITORY_SCALE
    labels = np.array([row[3] for row in rows])
    hubs = defaultdict(set)
    for row in rows:
        hubs[row[3]].add(row[4:])
    assert sorted(hubs) == list(range(min(8, len(set(points))))) and all(
        len(hub) == 1 for hub in hubs.values()
    )
    centers = (
        np.array([hubs[label].pop() for label in range(len(hubs))])
        * planning.TERRITORY_SCALE
    )
    distances = np.linalg.norm(coords[:, None] - centers, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-3).all()
    assert all(
        np.linalg.norm(coords[labels == label].mean(axis=0) - center) <= 11
        for label, center in enumerate(centers)
    )
    baseline_strips = [
        strip
        for strip in np.array_split(coords[np.argsort(coords[:, 0])], 8)
        if len(strip)
    ]
    assert (assigned_distances**2).sum() <= sum(
        ((strip - strip.mean(axis=0)) ** 2).sum() for strip in baseline_strips
    ) + 1e-9


@pytest.mark.parametrize(
    "venues",
    [VENUES, VENUES[:130], VENUES[127:181], VENUES[130:140], VENUES[123:180]],
    ids=["far outliers", "one town", "five points", "one point", "eight points"],
)
def test_territories(spark, venues):
    result_df = planning.territories(_create_venues_df(spark, venues))
    _assert_territories(result_df, [venue.point for venue in venues])
    assert_same_rows(
        planning.territories(_create_venues_df(spark, venues[::-1]).repartition(3)),
        collect_sorted_rows(result_df),
    )


def test_plans_return_no_rows_without_venues(spark):
    unlocated_df = _create_venues_df(spark, [])
    businesses_df = create_business_df(spark, [])
    for plan in (planning.nearest_venues, planning.clusters, planning.territories):
        assert plan(unlocated_df).isEmpty()
    assert planning.art_walks(unlocated_df, anchors=unlocated_df).isEmpty()
    assert planning.select_exhibition_sites(unlocated_df, businesses_df).isEmpty()


def test_plans_on_sample_data(spark, sample):
    documents = collect_sorted_rows(
        queries.export_venues(spark, sample.folder),
        *_create_venues_df(spark, []).columns,
        "contained_businesses",
    )
    venues = [
        Venue(
            *row[:3],
            row[3:5],
            any(entry[2] in ("gallery", "museum") for entry in row[5]),
        )
        for row in documents
        if row[3] is not None
    ]
    points = [
        row[2]
        for row in set(
            sample.rows("derived_businesses", "source", "source_id", "geometry")
        )
    ]
    nearest_df = queries.nearest_venues(spark, sample.folder).select(
        "objectid", "place", "distance_m"
    )
    assert_same_rows(
        nearest_df,
        [(*row[:2], row[4]) for row in _expected_nearest_neighbors(venues)],
        1e-6,
    )
    assert_same_rows(
        queries.art_walk_reach(spark, sample.folder), _expected_shortest_paths(venues)
    )
    assert_same_rows(
        queries.pick_exhibition_sites(spark, sample.folder),
        _expected_selections(venues, points),
    )
    _assert_territories(
        queries.venue_hubs(spark, sample.folder), [venue.point for venue in venues]
    )
