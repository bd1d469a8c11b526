"""Measure the memory usage of Python task code."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterable

import pyarrow as pa


def measure_peak_bytes(results: Iterable[object]) -> int:
    """Consume `results` and return peak Python memory plus peak Arrow allocation, the latter sampled at each item."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        peak_arrow_bytes = (
            max(pa.total_allocated_bytes() for _ in results) - baseline_bytes
        )
        return peak_arrow_bytes + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
