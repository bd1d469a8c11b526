"""Test warehouse tables, scratch tables, and the spatially partitioned footprints table."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    footprints,
    rectangle,
    collect_sorted_rows,
    table,
)
from venuescout.jobs import map_windows
from venuescout.plans.places import Extent
from venuescout.queries.buildings import DEFAULT_WINDOW, footprint_window_search
from venuescout.scratch import materialize, scratch_scope
from venuescout.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("numbers", failing_df)
    with pytest.raises(Exception, match="stopped"):
        warehouse.upsert("numbers", failing_df, ["id"])
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", snapshot_df.where("id > 5"))
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (3, 0)
    [unused_folder] = warehouse.unused_folders()
    assert all(
        unused_folder.removeprefix("file:") in file for file in snapshot_df.inputFiles()
    )


def test_upserts_match_reference_and_compact_only_past_threshold(
    spark, at_any_size, warehouse
):
    rng = random.Random(13)
    schema = "key int, value double"
    rows = [(i % 2_000 or None, rng.random()) for i in range(4_000)]
    warehouse.replace("values", table(spark, schema, rows).coalesce(1))
    folders = [warehouse.version("values").folder]
    for batch_size in (3, 3, 1_500, 3, 0):
        updates = [
            (rng.randrange(1, batch_size + 3), rng.random()) for _ in range(batch_size)
        ]
        deleted_keys = [(rng.randrange(1, 9),)]
        batch_df = table(spark, schema, updates).coalesce(1)
        warehouse.upsert(
            "values", batch_df, ["key"], table(spark, "key int", deleted_keys)
        )
        affected_keys = {row[0] for row in updates + deleted_keys}
        rows = [row for row in rows if row[0] not in affected_keys] + updates
        assert_same_rows(warehouse.read("values"), rows)
        folders.append(warehouse.version("values").folder)
    assert [folders.index(folder) for folder in folders] == [0, 0, 0, 3, 3, 3]


def test_small_upsert_does_not_rewrite_base_table_or_larger_patch(spark, warehouse):
    def make_batch(n: int):
        return spark.range(n, numPartitions=1).selectExpr(
            "id AS key", "xxhash64(id) AS noise", f"{n} AS batch"
        )

    versions = []
    for batch_size in (200_000, 10_000, 10, 5):
        warehouse.upsert("values", make_batch(batch_size), ["key"])
        versions.append(warehouse.version("values"))
    assert (
        len({version.folder for version in versions})
        == len({version.patches[0] for version in versions[1:]})
        == 1
    )
    assert [len(version.patches) for version in versions] == [0, 1, 2, 2]
    counts_by_batch = collect_sorted_rows(
        warehouse.read("values").groupBy("batch").count()
    )
    assert counts_by_batch == [(5, 5), (10, 5), (10_000, 9_990), (200_000, 190_000)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(2)).inputFiles()
    assert scoped_files and not any(
        Path(file.removeprefix("file://")).exists() for file in scoped_files
    )
    assert (outer_df.count(), materialize(spark.range(3)).count()) == (1, 3)


def test_window_search_returns_each_footprint_once_and_prunes_partitions(
    spark, warehouse
):
    grid = {
        f"{x} {y}": rectangle(x / 2, y / 2, x / 2 + 0.25, y / 2 + 0.25)
        for x in range(-8, 8)
        for y in range(-8, 8)
    }
    boxes = grid | {
        "vast": rectangle(-50, -50, 50, 50),
        "from next door": rectangle(-0.1, -0.1, 0.3, 0.3),
    }
    rows = [(key, None, [[ring]]) for key, ring in boxes.items()] + [
        ("none", None, None)
    ]
    map_windows.store_by_location(warehouse, footprints(spark, rows), tile_degrees=1.0)
    stored_df = warehouse.read(map_windows.FOOTPRINTS_BY_LOCATION)
    assert stored_df.count() == len(rows)

    # Corrupt the distant tiles so that the search succeeds only if their partitions are pruned.
    for file in stored_df.inputFiles():
        if "tile_x=3" in file or "tile_y=-3" in file:
            with open(file.removeprefix("file://"), "r+b") as handle:
                handle.truncate(10)
    result_df = map_windows.fetch_window(
        warehouse, Extent(south=0.25, west=0.25, north=0.4, east=0.5)
    )
    assert collect_sorted_rows(result_df, "objectid") == [
        ("0 0",),
        ("1 0",),
        ("from next door",),
        ("vast",),
    ]


def test_default_window_search_on_sample_data(spark, sample):
    loaded_ids = {key for (key,) in sample.rows("loaded_footprints", "objectid")}
    south, west, north, east = DEFAULT_WINDOW
    expected = [
        (key, xmin, ymin, xmax, ymax)
        for source, key, status, *_, xmin, ymin, xmax, ymax in sample.rows("decode_wkt")
        if (source, status) == ("raw_footprints", "ok") and key in loaded_ids
        if xmin <= east and xmax >= west and ymin <= north and ymax >= south
    ]
    assert expected
    assert_same_rows(
        footprint_window_search(spark, sample.folder).drop("bin", "name", "geometry"),
        expected,
    )


@pytest.mark.parametrize("count", [1, 500])
def test_building_lookup_skips_non_matching_row_groups(spark, tmp_path, count):
    """Every file spans the full BIN range, so min/max statistics alone cannot skip any of them."""
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "id", "string(1000000 + id * 7919 % 24000) AS bin"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("buildings", df)
    ids = range(4_000, 4_000 + count)
    result_df = warehouse.read("buildings").where(
        col("bin").isin([str(1_000_000 + n * 7919 % 24_000) for n in ids])
    )
    assert sorted(row.id for row in result_df.collect()) == list(ids)
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3_000
