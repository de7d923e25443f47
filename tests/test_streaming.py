"""Tests for out-of-order data and crash recovery in streaming jobs, and for ping file ingestion."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dwellgrid.definitions import build_definition_sql
from dwellgrid.plans.coverage.job import load_unified_signal
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.plans.zones.visits import build_zone_index
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.store import TableStore, Snapshot
from dwellgrid.streaming import (
    blank_spots,
    cell_load,
    health,
    landing,
    mobility,
    positions,
    sessions,
)
from dwellgrid.streaming.feeds import run_available_now, read_feed
from dwellgrid.streaming.ingest import ingest_ping_files
from dwellgrid.streaming.replay import replay_layer
from dwellgrid.streaming.silences import SILENCES, keep_silences
from tests.building import MONDAY, make_ping, make_rectangle, save_layers, table
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.crashing import crashing

# Output table for each SQL definition.
RESULT_TABLES = {
    "attractiveness_index": mobility.INDEX_BY_DATE,
    "stream_subscriber_location": mobility.LOCATIONS_BY_DATE,
    "stream_ping_dedup": landing.CLEAN_PINGS,
    "stream_latest_position": positions.LATEST_POSITIONS,
    "stream_cell_load": cell_load.CELL_LOAD,
    "stream_zone_sessions": sessions.ZONE_SESSIONS,
    "stream_signal_silences": SILENCES,
    "stream_blank_spot_updates": blank_spots.CURRENT_BLANK_SPOTS,
    "stream_feed_health": health.FEED_HEALTH,
}

# Late-arriving rows: delivered last, but with an early event date. The ping can affect the five
# day parts of at most two cells, whereas a table has hundreds of rows for that date.
LATE_PING = make_ping("1", MONDAY + timedelta(days=3, hours=9, seconds=1), 4500, 1500)
OTHER_LATE_ROWS = {
    "stream_signal_silences": make_ping("1", MONDAY + timedelta(hours=112), 4500, 1500),
    "stream_blank_spot_updates": (999, MONDAY + timedelta(days=3), "delete", 1),
}
MAX_ROWS_PER_LATE_ROW = 10


class StreamHarness:
    """Run a streaming job against an input directory that the test writes batches to."""

    def __init__(self, spark, folder: Path, job, layer: str = "pings"):
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self.store = TableStore(spark, folder / "output")
        self.writer = job(read_feed(spark, str(self._inbox), layer), self.store)

    def deliver(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet"
        )
        run_available_now(self.writer)


def at(hour: float, imsi: str = "a", x: float = 1) -> tuple:
    return make_ping(imsi, MONDAY + timedelta(hours=hour), x, 1)


def collect_hour_offsets(df, *columns: str) -> list[tuple]:
    return [
        tuple(
            timestamp and (timestamp - MONDAY) / timedelta(hours=1) for timestamp in row
        )
        for row in collect_sorted_tuples(df, *columns)
    ]


@pytest.fixture(scope="module")
def stores_after_crashes(spark, folders, tmp_path_factory) -> dict[str, Snapshot]:
    """Run each job on out-of-order input, crashing once just before a commit and once just after.

    Return each job's snapshot after all rows are processed. One further commit adds a late row.
    """
    data_dir = folders["odd"]
    cells = cell_index(spark, data_dir)
    demand = read_layer(spark, data_dir, "demand_grid")
    jobs = {
        "attractiveness_index": partial(
            mobility.keep_index, cells=cells, demand=demand
        ),
        "stream_subscriber_location": mobility.keep_locations,
        "stream_ping_dedup": landing.land_pings,
        "stream_latest_position": partial(positions.keep_latest_positions, cells=cells),
        "stream_cell_load": partial(cell_load.keep_cell_load, cells=cells),
        "stream_zone_sessions": partial(
            sessions.keep_zone_sessions, zones=build_zone_index(spark, data_dir)
        ),
        "stream_signal_silences": keep_silences,
        "stream_feed_health": health.keep_feed_health,
        "stream_blank_spot_updates": partial(
            blank_spots.keep_blank_spots,
            demand=demand,
            coverage=load_unified_signal(spark, data_dir),
        ),
    }

    def run_with_crashes(name: str, folder: Path) -> Snapshot:
        layer = "demand_edits" if name == "stream_blank_spot_updates" else "pings"
        rows = pq.read_table(f"{data_dir}/{layer}.parquet")
        stream = StreamHarness(spark, folder, jobs[name], layer)
        stream.deliver(rows[len(rows) // 2 :])
        with crashing(stream.store, after_commit=False):
            stream.deliver(rows[: len(rows) // 2])
        with crashing(stream.store, after_commit=True):
            run_available_now(stream.writer)
        run_available_now(stream.writer)
        snapshot = stream.store.current()
        stream.deliver(table(layer, [OTHER_LATE_ROWS.get(name, LATE_PING)]))
        return snapshot

    job_dirs = [tmp_path_factory.mktemp(name) for name in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        return dict(zip(jobs, pool.map(run_with_crashes, jobs, job_dirs)))


@pytest.fixture(scope="module")
def late_writes(stores_after_crashes) -> dict[str, Counter]:
    """Count the rows each job wrote to each table when processing its late row."""
    write_counts = {name: Counter() for name in stores_after_crashes}
    for name, snapshot in stores_after_crashes.items():
        output_dir = Path(snapshot.folder.path)
        for file in output_dir.glob(f"*/{snapshot.number + 1:08d}-*/**/*.parquet"):
            write_counts[name][
                file.relative_to(output_dir).parts[0]
            ] += pq.read_metadata(file).num_rows
    return write_counts


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_exactly_once_with_out_of_order_input_and_crashes(
    folders, stores_after_crashes, name
):
    expected = run_sql(build_definition_sql(name), folders["odd"])
    actual = stores_after_crashes[name].read(RESULT_TABLES[name])
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_late_row_writes_only_affected_rows(late_writes, name):
    assert 0 < sum(late_writes[name].values())
    assert max(late_writes[name].values()) <= MAX_ROWS_PER_LATE_ROW


def test_layer_is_streamed_in_place_in_bounded_batches(spark, tmp_path):
    layer_dir = tmp_path / "pings.parquet"
    store = TableStore(spark, tmp_path / "output")
    layer_dir.mkdir()

    def replay_and_count(*batches: list[tuple]) -> int:
        for rows in batches:
            pq.write_table(
                table("pings", rows),
                layer_dir / f"{len(list(layer_dir.iterdir()))}.parquet",
            )
        replay_layer(str(tmp_path), "pings", store, landing.land_pings, batch_bytes=1)
        return store.read(landing.CLEAN_PINGS).count()

    assert (
        replay_and_count([at(0), at(0)], [at(1), at(0)], [at(2), at(3, imsi=None)]) == 3
    )
    assert replay_and_count() == 3
    assert collect_sorted_tuples(store.read(landing.QUARANTINE), "reason") == [
        ("no_imsi",)
    ]
    assert store.current().facts["last_batch"] == 2
    assert replay_and_count([at(2), at(4)]) == 4


def test_output_dir_rejects_different_job_or_rewritten_input(spark, tmp_path):
    data_dir = save_layers(tmp_path, pings=[at(0)])
    output_dir = tmp_path / "output"
    assert landing.stream_ping_dedup(spark, data_dir, output_dir).count() == 1
    with pytest.raises(ValueError, match="the stream of"):
        health.stream_feed_health(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="the input of"):
        landing.stream_ping_dedup(
            spark, save_layers(tmp_path, pings=[at(0), at(1)]), output_dir
        )


def test_feed_health_tolerates_source_clock_skew(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, health.keep_feed_health)
    for hours in ([0, 720], [1, 1.5, 2], [0.5, 3]):
        stream.deliver(table("pings", map(at, hours)))
    hourly_counts = collect_sorted_tuples(
        stream.store.read(health.FEED_HEALTH), "received_hour", "n_rows"
    )
    assert [n_rows for _, n_rows in hourly_counts] == [2, 2, 1, 1, 1]


def test_ping_is_rejected_only_beyond_allowed_lateness(spark, tmp_path):
    deadline = MONDAY + timedelta(hours=7)
    at_deadline = make_ping("a", MONDAY + timedelta(minutes=10), 1, 1, deadline)
    past_deadline = make_ping(
        "a", MONDAY + timedelta(minutes=20), 1, 1, deadline + timedelta(microseconds=1)
    )
    stream = StreamHarness(spark, tmp_path, mobility.keep_locations)
    stream.deliver(table("pings", [at(0), at_deadline, past_deadline]))
    assert collect_sorted_tuples(
        stream.store.read(mobility.LOCATIONS_BY_DATE), "sum_weight"
    ) == [(600,)]
    assert collect_sorted_tuples(stream.store.read(mobility.TOO_LATE_PINGS)) == [
        past_deadline
    ]


def test_late_pings_shorten_split_and_retract_silences(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, keep_silences)

    def deliver_and_collect_silences(*pings: tuple) -> list[tuple]:
        stream.deliver(table("pings", pings))
        return collect_hour_offsets(
            stream.store.read(SILENCES), "silent_from", "resumed_at"
        )

    assert deliver_and_collect_silences(at(0), at(6), at(13), at(80)) == [
        (6, 13),
        (13, 80),
    ]
    assert deliver_and_collect_silences(at(50), at(90, "b")) == [
        (6, 13),
        (13, 50),
        (50, 80),
        (80, None),
    ]
    assert deliver_and_collect_silences(at(10), at(52), at(85)) == [(13, 50), (52, 80)]


def test_old_dates_are_rescored_only_when_normalisation_range_changes(spark, tmp_path):
    def make_stationary_pings(*hours: int) -> pa.Table:
        return table(
            "pings", [at(hour + offset) for hour in hours for offset in (0, 0.5)]
        )

    data_dir = save_layers(
        tmp_path,
        aoi_cells=[(1, "a", [make_rectangle(0, 0, 9)])],
        demand_grid=[(1, "a", 0, 0, 0)],
    )
    demand = read_layer(spark, data_dir, "demand_grid")
    job = partial(mobility.keep_index, cells=cell_index(spark, data_dir), demand=demand)
    stream = StreamHarness(spark, tmp_path, job)
    monday_versions = []
    for pings in (
        make_stationary_pings(1, 9, 10, 11),
        make_stationary_pings(33, 34),
        make_stationary_pings(35, 36, 37),
    ):
        stream.deliver(pings)
        monday_versions.append(
            stream.store.current().read(mobility.INDEX_BY_DATE, [str(MONDAY.date())])
        )
    assert monday_versions[0].inputFiles() == monday_versions[1].inputFiles()
    assert collect_sorted_tuples(
        monday_versions[1], "sum_device", "poi_attractiveness"
    ) == [(1, 0), (3, 0.5)]
    assert collect_sorted_tuples(
        monday_versions[2], "sum_device", "poi_attractiveness"
    ) == [(1, 0), (3, 0.25)]


def test_ingest_classifies_lines_by_first_error_and_reads_each_file_once(
    spark, tmp_path
):
    # Synthetic, deliberately malformed lines mapped to their expected status.
    rejected_lines = {
        "001;2024-03-04 08:00:00;1;2": "bad_field_count",
        "001,2024-03-04 08:00:00,1,5,2,5": "bad_field_count",
        " ": "bad_field_count",
        ",never,n/a,2": "no_imsi",
        "001,never,n/a,2": "bad_time",
        "imsi,date_time,x,y ": "bad_time",
        **{
            f"001,2024-03-04 08:00:00,{x},2": "bad_position"
            for x in ("", "1e3", "+1", " 1", "1.", ".5", "−1", "NaN", "9" * 400)
        },
    }
    valid_line = "007,2024-3-4 8:0:0.5,-1.50,2"
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "first.csv").write_bytes(
        f"imsi,date_time,x,y\r\n{valid_line}\r{valid_line}\n\n".encode()
    )
    assert ingest_ping_files(spark, str(input_dir), output_dir).count() == 2
    (input_dir / "second.csv").write_bytes("\n".join(rejected_lines).encode())
    ingest_ping_files(spark, str(input_dir), output_dir)

    ingested_df = ingest_ping_files(spark, str(input_dir), output_dir)
    expected_row = ("ok", "007", datetime(2024, 3, 4, 8), -1.5, 2, None)
    assert collect_sorted_tuples(ingested_df.filter("status = 'ok'")) == [
        expected_row,
        expected_row,
    ]
    assert collect_sorted_tuples(
        ingested_df.filter("imsi IS NULL"), "raw_line", "status"
    ) == sorted(rejected_lines.items())
