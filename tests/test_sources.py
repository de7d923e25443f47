"""Tests for reading and writing layers, stored tables and intermediate tables."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from dwellgrid.sources.addresses import Layers
from dwellgrid.sources.layers import (
    FORMATS,
    MissingColumnsError,
    read_layer,
    write_layer,
)
from dwellgrid.sources.scratch import materialise, get_shared_folder, short_lived_tables
from dwellgrid.sources.store import FOLDERS_PER_TIER, Table, TableStore, Transaction
from tests.building import MONDAY, make_df
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.odd_layers import EDGE_CASE_TEXTS, INVALID_POLYGONS

DAYS_TABLE = Table("days", "date date, key int", partition="date")
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)

parametrize_file_formats = pytest.mark.parametrize("file_format", FORMATS)


@parametrize_file_formats
def test_round_trip_preserves_strings_numbers_and_timestamps(
    spark, tmp_path, file_format
):
    arrival_time = MONDAY.replace(microsecond=123456)
    pings = make_df(
        spark,
        "pings",
        [(text, text, 0.1 + 0.2, -1e-300, arrival_time) for text in EDGE_CASE_TEXTS],
    )
    write_layer(pings, tmp_path, "pings", file_format)
    assert collect_sorted_tuples(
        read_layer(spark, tmp_path, "pings")
    ) == collect_sorted_tuples(pings)


@parametrize_file_formats
def test_round_trip_preserves_invalid_polygons(spark, tmp_path, file_format):
    cells = make_df(
        spark, "aoi_cells", [(i, None, p) for i, p in enumerate(INVALID_POLYGONS)]
    )
    write_layer(cells, tmp_path, "aoi_cells", file_format)
    reloaded_df = read_layer(spark, tmp_path, "aoi_cells").orderBy("objectid")
    assert json.dumps(collect_dicts(reloaded_df)) == json.dumps(collect_dicts(cells))


@parametrize_file_formats
def test_read_layer_raises_on_missing_column(spark, tmp_path, file_format):
    write_layer(
        make_df(spark, "pings", [("a",)]).drop("y"), tmp_path, "pings", file_format
    )
    with pytest.raises(MissingColumnsError, match="lacks y"):
        read_layer(spark, tmp_path, "pings")


@parametrize_file_formats
def test_read_layer_ignores_column_case_and_order(spark, tmp_path, file_format):
    layer = make_df(
        spark, "extra int, GRID_ID string, OBJECTID bigint", [(0, "A-1", 7)]
    )
    write_layer(layer, tmp_path, "cells", file_format)
    reloaded_df = read_layer(
        spark, tmp_path, "cells", schema="objectid bigint, grid_id string"
    )
    assert collect_dicts(reloaded_df) == [{"objectid": 7, "grid_id": "A-1"}]


def test_overwriting_existing_layer_or_reading_missing_layer_raises(spark, tmp_path):
    write_layer(spark.range(1), tmp_path, "numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        write_layer(spark.range(2), tmp_path, "numbers")
    write_layer(spark.range(2), tmp_path, "numbers", append=True)
    assert read_layer(spark, tmp_path, "numbers", schema="id bigint").count() == 3
    with pytest.raises(FileNotFoundError, match="no layer pings"):
        read_layer(spark, tmp_path, "pings")


def test_partition_overwrite_does_not_rewrite_other_partitions(spark):
    store = TableStore(spark)
    with store.update() as txn:
        txn.append(
            DAYS_TABLE,
            make_df(spark, DAYS_TABLE.schema, [(FIRST, 1), (SECOND, 2), (SECOND, 3)]),
        )
    original_files = txn.read(DAYS_TABLE, [str(FIRST)]).inputFiles()
    with store.update() as txn:
        txn.replace(
            DAYS_TABLE,
            make_df(spark, DAYS_TABLE.schema, [(SECOND, 2), (SECOND, 4)]),
            [str(SECOND)],
        )
    assert collect_sorted_tuples(store.read(DAYS_TABLE)) == [
        (FIRST, 1),
        (SECOND, 2),
        (SECOND, 4),
    ]
    assert txn.read(DAYS_TABLE, [str(FIRST)]).inputFiles() == original_files


def test_row_versions_are_resolved_compacted_and_vacuumed(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    keyed_table = Table("keyed", "key int, value int", key=("key",))
    with store.update() as txn:
        txn.append(
            keyed_table, make_df(spark, keyed_table.schema, [(1, 0), (2, 0), (3, 0)])
        )
    with store.update() as txn:
        txn.revise(
            keyed_table,
            txn.read(keyed_table),
            make_df(spark, keyed_table.schema, [(1, 0), (3, 1)]),
        )
    assert store.current().history(keyed_table).count() == 5
    for value in range(FOLDERS_PER_TIER - 1):
        with store.update() as txn:
            txn.append(keyed_table, make_df(spark, keyed_table.schema, [(3, value)]))

    (tmp_path / "keyed" / "notes.txt").touch()
    TableStore(spark, tmp_path).release_superseded()
    assert len(list(tmp_path.glob("keyed/*"))) == FOLDERS_PER_TIER + 3
    store.release_superseded()
    assert len(list(tmp_path.glob("keyed/*"))) == 3
    assert collect_sorted_tuples(store.read(keyed_table)) == [(1, 0), (3, value)]


def test_read_layer_uses_per_layer_source_address(spark, tmp_path):
    cells = make_df(spark, "aoi_cells", [(1, "A-1", None)])
    cells.toDF("OBJECTID", "Grid_Id", "rings").createOrReplaceTempView("surveyed_cells")
    cells.drop("rings").createOrReplaceTempView("bare_cells")
    cells.write.orc(str(tmp_path / "elsewhere"))
    for address in ("table:surveyed_cells", f"orc:{tmp_path}/elsewhere"):
        inputs = Layers(None, {"aoi_cells": address})
        assert_same_rows(read_layer(spark, inputs, "aoi_cells"), cells)
    with pytest.raises(MissingColumnsError, match="lacks rings"):
        read_layer(spark, Layers(None, {"aoi_cells": "table:bare_cells"}), "aoi_cells")


def test_failed_transaction_preserves_previous_snapshot(spark):
    store = TableStore(spark)
    original_df = make_df(spark, DAYS_TABLE.schema, [(FIRST, 1)])
    with store.update() as txn:
        txn.append(DAYS_TABLE, original_df)
    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace(DAYS_TABLE, make_df(spark, DAYS_TABLE.schema, [(SECOND, 2)]))
        txn.facts["done"] = True
        raise InterruptedError
    assert_same_rows(store.read(DAYS_TABLE), original_df)
    assert store.current().facts == {}


def test_only_first_concurrent_transaction_commits(spark):
    store = TableStore(spark)
    first_txn = Transaction(store.current())
    second_txn = Transaction(store.current())
    first_txn.append(DAYS_TABLE, make_df(spark, DAYS_TABLE.schema, [(FIRST, 1)]))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert collect_sorted_tuples(store.read(DAYS_TABLE)) == [(FIRST, 1)]


def test_materialise_uses_checkpoint_dir_and_short_lived_tables_are_deleted(spark):
    retained_df = materialise(spark.range(3))
    with short_lived_tables():
        temp_df = materialise(spark.range(3))
    retained_path, temp_path = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (retained_df, temp_df)
    )
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists() and not temp_path.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
