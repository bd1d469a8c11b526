"""Tests that Python worker memory stays bounded when reading JSON arrays, regardless of batch size."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from tests.memory import measure_peak_bytes
from venuescout.sources import json_files


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_large_batch_is_scanned_in_chunks(count):
    text = json.dumps(
        [{"id": i, "names": ["a name } of some length"] * 150} for i in range(count)]
    ).encode()
    fragments = text.split(b"{")
    batch = pa.record_batch(
        {"file": [1] * len(fragments), "block": [0] * len(fragments), "text": fragments}
    )
    assert (
        b"".join(
            part[-1]
            for parts in json_files._split_blocks(None, iter([batch]))
            for part in parts
        )
        == text
    )
    assert measure_peak_bytes(json_files._split_blocks(None, iter([batch]))) < 16 << 20
