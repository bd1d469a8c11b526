"""Brute-force reference implementations of the geometry and graph operations, using exact arithmetic where needed."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

from tests.support import Point, Ring, Shape


def orientation(a: Point, b: Point, c: Point) -> int:
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    cross_product = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (cross_product > 0) - (cross_product < 0)


def shape_edges(shape: Shape) -> list[tuple[Point, Point]]:
    return [edge for polygon in shape for ring in polygon for edge in pairwise(ring)]


def is_on_segment(point: Point, a: Point, b: Point) -> bool:
    return (
        all(min(p, q) <= coord <= max(p, q) for coord, p, q in zip(point, a, b))
        and orientation(a, b, point) == 0
    )


def _is_in_ring(point: Point, ring: Ring) -> bool:
    spanning_edges = (
        sorted(edge)
        for edge in pairwise(ring)
        if (edge[0][0] <= point[0]) != (edge[1][0] <= point[0])
    )
    return (
        sum(orientation(left, right, point) < 0 for left, right in spanning_edges) % 2
        == 1
    )


def contains(shape: Shape, point: Point) -> bool:
    inside = any(
        _is_in_ring(point, shell)
        and not any(_is_in_ring(point, hole) for hole in holes)
        for shell, *holes in shape
    )
    return inside and not any(
        is_on_segment(point, *edge) for edge in shape_edges(shape)
    )


def edges_cross(e: tuple[Point, Point], f: tuple[Point, Point]) -> bool:
    return (
        orientation(*e, f[0]) * orientation(*e, f[1]) < 0
        and orientation(*f, e[0]) * orientation(*f, e[1]) < 0
    )


def touch(e: tuple[Point, Point], f: tuple[Point, Point]) -> bool:
    return (
        any(is_on_segment(end, *e) for end in f)
        or any(is_on_segment(end, *f) for end in e)
        or edges_cross(e, f)
    )


def signed_area(ring: Ring) -> Fraction:
    exact_ring = [(Fraction(x), Fraction(y)) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(exact_ring)) / 2


def ring_sum_area(shape: Shape) -> float:
    areas = ([abs(signed_area(ring)) for ring in polygon] for polygon in shape)
    return float(sum(shell - sum(holes) for shell, *holes in areas))


def validity_flags(shape: Shape) -> tuple[bool, bool, bool]:
    """Return flags for a zero-area ring, crossing edges, and a hole with a vertex outside its shell."""
    outside_shell = (
        not _is_in_ring(vertex, shell)
        and not any(is_on_segment(vertex, *edge) for edge in pairwise(shell))
        for shell, *holes in shape
        for hole in holes
        for vertex in hole
    )
    return (
        any(abs(signed_area(ring)) < 1e-16 for polygon in shape for ring in polygon),
        any(edges_cross(e, f) for e, f in combinations(shape_edges(shape), 2)),
        any(outside_shell),
    )


class _Line(NamedTuple):
    start: Fraction
    end: Fraction
    slope: Fraction
    offset: Fraction


def covered_area(shapes: Sequence[Shape], by_all: bool = False) -> float:
    """Compute the union area (intersection area if `by_all`) by testing the midpoint of each vertical trapezoid."""
    x_coords = [[start[0] for start, _ in shape_edges(shape)] for shape in shapes]
    min_x, max_x = (
        (max(map(min, x_coords)), min(map(max, x_coords)))
        if by_all
        else (-math.inf, math.inf)
    )
    slab_bounds = {Fraction(x) for xs in x_coords for x in xs if min_x <= x <= max_x}
    lines = set()
    for a, b in (sorted(edge) for shape in shapes for edge in shape_edges(shape)):
        if min_x < b[0] and a[0] < min(b[0], max_x):
            x1, y1, x2, y2 = map(Fraction, (*a, *b))
            lines.add(
                _Line(x1, x2, (y2 - y1) / (x2 - x1), y1 - x1 * (y2 - y1) / (x2 - x1))
            )
    for a, b in combinations(lines, 2):
        if max(a.start, b.start) < min(a.end, b.end) and a.slope != b.slope:
            x = (b.offset - a.offset) / (a.slope - b.slope)
            slab_bounds.update(
                [x]
                if max(a.start, b.start, min_x) < x < min(a.end, b.end, max_x)
                else []
            )
    area = Fraction(0)
    for left, right in pairwise(sorted(slab_bounds)):
        x = (left + right) / 2
        heights = sorted(
            {
                line.slope * x + line.offset
                for line in lines
                if line.start < x < line.end
            }
        )
        for low, high in pairwise(heights):
            midpoint = (float(x), float((low + high) / 2))
            if (all if by_all else any)(contains(shape, midpoint) for shape in shapes):
                area += (right - left) * (high - low)
    return float(area)


def distance_to_edge(point: Point, a: Point, b: Point) -> float:
    p = complex(*point) - complex(*a)
    d = complex(*b) - complex(*a)
    return abs(p - d * min(max((p / d).real, 0), 1)) if d else abs(p)


def douglas_peucker(line: Ring, tolerance: float) -> Ring:
    max_distance, index = max(
        (distance_to_edge(point, line[0], line[-1]), index)
        for index, point in enumerate(line)
    )
    if max_distance <= tolerance:
        return [line[0], line[-1]]
    return douglas_peucker(line[: index + 1], tolerance)[:-1] + douglas_peucker(
        line[index:], tolerance
    )


def parse_wkt(text: str) -> Shape:
    return [
        [
            [tuple(map(float, pair.split())) for pair in ring.split(",")]
            for ring in re.findall(r"\(([^()]+)", part)
        ]
        for part in text.split(")),")
    ]


def haversine_meters(a: Point, b: Point) -> float:
    x1, y1, x2, y2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_008.8 * math.asin(min(math.sqrt(haversine), 1))


def connected_components(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    labels = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbors[node]
    return labels


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for i, char_b in enumerate(b):
            row.append(
                min(prev_row[i] + (char_a != char_b), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def naive_bayes(training_data: Sequence[tuple[str, str]]) -> Callable[[str], str]:
    """Train a multinomial naive Bayes classifier with add-one smoothing on (text, label) pairs."""
    doc_counts = Counter(label for _, label in training_data)
    word_counts = defaultdict(Counter)
    for text, label in training_data:
        word_counts[label].update(re.findall(r"[^\W_]+", text.lower()))
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        label: word_counts[label].total() + len(vocabulary) for label in doc_counts
    }

    def predict(text: str) -> str:
        known_words = [
            word for word in re.findall(r"[^\W_]+", text.lower()) if word in vocabulary
        ]
        return max(
            sorted(doc_counts),
            key=lambda label: math.log(doc_counts[label])
            + sum(
                math.log((word_counts[label][word] + 1) / smoothed_totals[label])
                for word in known_words
            ),
        )

    return predict
