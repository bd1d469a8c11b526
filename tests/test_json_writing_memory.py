"""Tests that Python worker memory stays close to the output file size when writing JSON arrays."""

from __future__ import annotations

import json
from itertools import repeat

import pyarrow as pa

from tests.memory import measure_peak_bytes
from tests.support import session_settings
from venuescout.sources import exports

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_writer_buffers_only_current_and_last_emitted_file():
    batch = pa.record_batch({"text": [json.dumps({"text": "x" * 1000}).encode()] * 100})
    file_bytes = 4 << 20
    assert (
        measure_peak_bytes(exports._arrays_of_size(file_bytes, repeat(batch, 200)))
        < 2.5 * file_bytes
    )


def test_writer_caps_arrow_batch_size_and_restores_session_setting(
    spark, tmp_path, monkeypatch
):
    def emit_batch_sizes(_file_bytes, batches):
        yield pa.record_batch(
            {"text": [json.dumps([batch.nbytes for batch in batches])]}
        )

    monkeypatch.setattr(exports, "_arrays_of_size", emit_batch_sizes)
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", "repeat('x', 100000) AS text"
    )
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "64m"}):
        exports.write_json_arrays(df, str(tmp_path / "export"))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"
    [batch_sizes] = (
        json.loads(path.read_bytes()) for path in tmp_path.glob("export/part-*.json")
    )
    assert sum(batch_sizes) > 30_000_000 and max(batch_sizes) < 9 << 20
