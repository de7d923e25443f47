"""Synthetic input layers for a small region, covering the edge cases the jobs must handle."""

import math
import random
from datetime import datetime, timedelta
from itertools import product

from dwellgrid.functions.signal import DEMAND_CLUSTERS
from tests.building import MONDAY, make_ping, make_concave_ring, make_rectangle

CELLS = {
    f"{'ABCDEFGH'[column]}-{row}": (1000 * column - 2000, 1000 * row - 3000)
    for column, row in product(range(8), range(6))
}
N_DAYS = 11

# The last two keys sort differently by code point than by UTF-16 code unit.
EDGE_CASE_KEYS = [None, "", "c-2", " C-2 ", "Ａ", "\U0001d400"]
EDGE_CASE_IMSIS = ["", " 001 ", "001_2", "\U0001f4f1", "9" * 132]
HOT_KEY_IMSI = "rig 'one' ${spark.app.name} \\"

# Synthetic, deliberately malformed strings and timestamps.
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a,"b"',
    "two\r\nlines",
    "\\N",
    "100%0A",
    "\ufeffÑ",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2024-3-5 7:8:9",
    "  2024-03-05 07:30:00.999 WIB",
    "2024-03-05T07:31:00",
    "2024-03-05 07:32:001",
    "2024-02-30 10:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 07:33:60",
    "2024-03-05 07:34",
    "\t2024-03-05 07:35:00",
    "２０２４-03-05 07:36:00",
    "1969-12-31 23:10:00",
    "1969-12-31 23:50:00",
    "2024-03-10 02:10:00",
    "2024-03-10 02:50:00",
]
INVALID_POLYGONS = [
    None,
    [],
    [None],
    [[]],
    [[(0, 0), (900, 900)]],
    [make_rectangle(0, 0, 900), None],
    [[(0, 0), None, (900, 0), (0, 900)]],
    [[(0, 0), (900, None), (0, 900)]],
    [[(0, 0), (math.nan, 0), (0, 900)]],
    [[(0, 0), (math.inf, 0), (0, 900)]],
]


def make_edge_case_layers() -> dict[str, list]:
    """Return the generated rows, keyed by layer name."""
    rng = random.Random(7)
    demand_rows = _demand(rng)
    return {
        "pings": _make_pings(rng),
        "aoi_cells": _make_aoi_rows(rng),
        "study_zones": _make_zone_rows(rng),
        "demand_grid": demand_rows,
        "demand_edits": _make_demand_edits(rng, len(demand_rows)),
        "signal_own": _make_signal_rows(rng, [()], share=0.9),
        "signal_crowd": _make_signal_rows(
            rng,
            [("OwnNet",), ("OWNNET",), ("RivalOne",), ("RivalTwo",), (None,)],
            share=0.5,
        ),
        **_make_base_map_layers(rng),
    }


def _make_base_map_layers(rng: random.Random) -> dict[str, list]:
    def sample_cell_origin() -> tuple:
        return rng.choice(list(CELLS.values()))

    def make_path() -> list[tuple]:
        x, y = sample_cell_origin()
        steps = [rng.choices([-500, 0, 500], k=2) for _ in range(rng.randint(1, 6))]
        return [(x, y), *((x := x + dx, y := y + dy) for dx, dy in steps)]

    roads = [[make_path()] for _ in range(45)] + [
        [make_path(), make_path()],
        [[(5, 5)]],
        [[(7, 7), (7, 7)]],
    ]
    roads += [roads[0], [roads[1][0][::-1]], [[(-900_000, -2960), (800_000, 2000)]]]
    roads += [[[(x, 250 + x % 70) for x in range(-2000, 6000, 20)]], *INVALID_POLYGONS]
    pois = [
        (x + rng.randrange(1000), y + rng.randrange(1000))
        for x, y in [*CELLS.values()] * 9
    ]
    pois += [
        *pois[:20],
        (0, 0),
        (0, 0),
        (1000, 700),
        (None, 0),
        (0, math.nan),
        (math.inf, 0),
    ]
    areas = [
        [make_concave_ring(rng, *sample_cell_origin(), rng.uniform(200, 1200), 40)]
        for _ in range(5)
    ]
    areas += [
        areas[0],
        [make_rectangle(3000, -3000, 3000), make_rectangle(4100, -1900, 800)],
    ]
    return {
        "roads": [
            (i, rng.choice(["main", None]), paths) for i, paths in enumerate(roads)
        ],
        "points_of_interest": [
            (i, None, rng.choice(EDGE_CASE_KEYS), *point)
            for i, point in enumerate(pois)
        ],
        "built_up_areas": list(enumerate(areas + INVALID_POLYGONS)),
    }


def _make_aoi_rows(rng: random.Random) -> list[tuple]:
    polygons = {
        grid_id: [make_rectangle(x, y, 1000)]
        for grid_id, (x, y) in CELLS.items()
        if grid_id != "D-1"
    }
    polygons["B-1"] += [
        make_rectangle(-800, -1800, 600),
        make_rectangle(-600, -1600, 200),
    ]
    polygons["C-1"] = [[(500, -2000), (1000, -1500), (500, -1000), (0, -1500)]]
    polygons["E-2"] = [make_concave_ring(rng, 2500, -500, 700, 300)]
    polygons["F-2"] = [[(3000, -1000), (4000, 0), (4000, -1000), (3000, 0)]]
    polygons["G-2"] = [
        make_rectangle(4000, -1000, 400),
        make_rectangle(4600, -400, 400)[::-1],
    ]
    polygons["H-2"] = [make_rectangle(5000, -1000, 1000)[:0:-1]]
    rows = [
        *polygons.items(),
        ("C-3", polygons["C-3"]),
        ("D-4", [make_rectangle(500, 500, 2000)]),
        ("stray", [[(5000, 2000), (9_000_000, 4_000_000), (5000, 2900)]]),
        *(
            (key, [make_rectangle(-100 * i, -1000, 1200)])
            for i, key in enumerate(EDGE_CASE_KEYS)
        ),
        *((key, [make_rectangle(-3000, 0, 1000)]) for key in EDGE_CASE_KEYS[-2:]),
        *(("C-3", rings) for rings in INVALID_POLYGONS),
    ]
    return [(objectid, *row) for objectid, row in enumerate(rows)]


def _make_zone_rows(rng: random.Random) -> list[tuple]:
    concave_polygons = [
        [
            make_concave_ring(
                rng, *rng.choice(list(CELLS.values())), rng.uniform(400, 3000), 25
            )
        ]
        for _ in range(10)
    ]
    polygons = [
        *concave_polygons,
        concave_polygons[0],
        [make_concave_ring(rng, 2000, 0, 90_000, 400)],
        [make_rectangle(-2500, -3500, 9000), make_rectangle(-1200, -1200, 2500)],
        [make_rectangle(-750, -1750, 100)],
        [make_rectangle(6000, -4000, 1000)],
        [make_rectangle(1000, 1000, 1000)],
        [[(0, 0), (1000, 1000), (1000, 0)]],
        [[(-2000, -2990), (6000, 2990), (6000, 3000), (-2000, -2980)]],
        [[(0, -2000), (3000, 1000), (3000, -2000), (0, 1000)]],
        [[(100, 100), (700, 400), (1300, 700)]],
        *INVALID_POLYGONS,
    ]
    return [
        (10 * i, None, rng.choice(["venue", None]), rings)
        for i, rings in enumerate(polygons)
    ]


def _places(rng: random.Random, key: str | None) -> tuple:
    name = (key or "?").strip()
    return (
        "East" if name > "E" else "West",
        name[0],
        rng.choice(["Hill", None]),
        name[-1],
    )


def _make_demand_values(
    rng: random.Random, key: str | None, rings: list | None
) -> tuple:
    factors = [
        rng.choice([None, math.nan, math.inf]) if rng.random() < 0.03 else rng.random()
        for _ in range(3)
    ]
    cluster = rng.choice(
        [*DEMAND_CLUSTERS, *DEMAND_CLUSTERS, "high-high", "Not Evaluated", None]
    )
    return (
        key,
        *factors,
        rng.choice(EDGE_CASE_TEXTS),
        cluster,
        *_places(rng, key),
        1e6,
        None,
        rings,
    )


def _demand(rng: random.Random) -> list[tuple]:
    cells = [
        (grid_id, [make_rectangle(x, y, 1000)])
        for grid_id, (x, y) in CELLS.items()
        if grid_id != "E-3"
    ]
    rows = [
        *cells,
        *rng.sample(cells, 5),
        *((f"{grid_id} again", rings) for grid_id, rings in cells[::5]),
        ("island", [make_rectangle(700_000, -300_000, 1000)]),
        ("sea", [make_rectangle(6000, -200_000, 400_000)]),
        *(
            (key, [make_rectangle(-3000, 1000 * i, 1000)])
            for i, key in enumerate(EDGE_CASE_KEYS)
        ),
        *(("B-2", rings) for rings in INVALID_POLYGONS),
    ]
    return [
        (objectid, *_make_demand_values(rng, *row)) for objectid, row in enumerate(rows)
    ]


def _make_demand_edits(rng: random.Random, n_demand_rows: int) -> list[tuple]:
    edits = []
    for edit_id in range(90):
        edited_at = MONDAY + timedelta(hours=12 * rng.randrange(2 * N_DAYS))
        operation = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        grid_id, origin = rng.choice(list(CELLS.items()))
        values = (
            _make_demand_values(rng, grid_id, [make_rectangle(*origin, 1000)])
            if operation == "upsert"
            else ()
        )
        edits.append(
            (
                edit_id,
                edited_at,
                operation,
                rng.randrange(0, n_demand_rows + 9, 2),
                *values,
            )
        )
    return edits + rng.sample(edits, 10)


def _make_signal_rows(
    rng: random.Random, operators: list[tuple], share: float
) -> list[tuple]:
    rows = []
    overlapping_keys = [f"{grid_id} again" for grid_id in list(CELLS)[::5]]
    for key, operator in product(
        [*CELLS, *overlapping_keys, *EDGE_CASE_KEYS, "C-3", "C-3", "island"], operators
    ):
        if key == "island" or rng.random() < share:
            category = "P4" if key == "island" else f"P{rng.randint(1, 4)}"
            dbm = -55.0 - 15 * int(category[1]) + rng.randint(0, 3)
            if rng.random() < 0.1 and key != "island":
                category = rng.choice([None, "p4", "P4 "])
            if rng.random() < 0.1:
                dbm = rng.choice([None, math.nan, -9999.0, -150.0, 0.0])
            text = rng.choice(EDGE_CASE_TEXTS)
            ring = make_rectangle(*CELLS.get(key, (500 * (len(rows) % 9), 0)), 1000)
            vertices = ", ".join(f"{x} {y}" for x, y in ring)
            wkt = f"POLYGON(({vertices}))" if len(rows) % 4 else text
            rows.append(
                (key, *_places(rng, key), *operator, text, dbm, category, text, wkt)
            )
    return [(objectid, *row) for objectid, row in enumerate(rows)]


def _make_routine_pings(
    rng: random.Random, imsi: str, locations: list[tuple]
) -> list[tuple]:
    home, work, leisure = rng.sample(locations, 3)
    jitter = rng.choice([0, 60, 400])
    pings = []
    for hour in range(24 * rng.randrange(3), 24 * rng.randint(N_DAYS - 2, N_DAYS)):
        x, y = (
            work if 8 <= hour % 24 < 17 else leisure if hour % 24 in (17, 18) else home
        )
        if rng.random() < 0.05:
            x, y = rng.choice(locations)
        for _ in range(
            0 if (hour // 9) % 11 == len(imsi) % 11 else rng.choice([0, 1, 2, 2, 3, 3])
        ):
            second = rng.choice([0, 1800, rng.randrange(3600)])
            event_time = MONDAY + timedelta(hours=hour, seconds=second)
            delay = timedelta(
                seconds=rng.choice([-5, 20.5, 3600.5, 25_200, 300_000, *[60] * 20])
            )
            dx, dy = (rng.randint(-jitter, jitter) / 4 for _ in "xy")
            pings.append(
                make_ping(imsi, event_time, x + dx, y + dy, event_time + delay)
            )
    return pings


def _make_hot_key_pings(rng: random.Random) -> list[tuple]:
    """Skew the dataset to one IMSI near a zone boundary, mostly with duplicate pings in a single hour."""
    offset_seconds = [
        *(rng.randrange(3000, 3600) for _ in range(9000)),
        *(rng.randrange(3600, 3700) for _ in range(300)),
        *(rng.randrange(100_000) for _ in range(200)),
    ]
    start = MONDAY + timedelta(days=2, hours=23)
    pings = [
        make_ping(
            HOT_KEY_IMSI,
            start + timedelta(seconds=s),
            rng.choice([480, 500, 520, 560]),
            500 - s // 40,
        )
        for s in offset_seconds
    ]
    return (
        pings
        + pings[:1] * 130_000
        + [make_ping(HOT_KEY_IMSI, start + timedelta(seconds=3300), 9e4, 0)]
    )


def _make_pings(rng: random.Random) -> list[tuple]:
    locations = [
        (x + rng.randrange(1000), y + rng.randrange(1000)) for x, y in CELLS.values()
    ][::3]
    locations += [
        (0, 0),
        (1000, 500),
        (-700, -1700),
        (1500, -1500),
        (-2500, 500),
        (2400, -400),
    ]
    locations += [
        (250, -1750),
        (3200, -500),
        (-3900, -2000),
        (-9000, 0),
        (300, -500),
        (6500, 2950),
    ]
    imsis = [*EDGE_CASE_IMSIS, *(f"{i:0{i}d}" for i in range(1, 20))]
    pings = [row for imsi in imsis for row in _make_routine_pings(rng, imsi, locations)]
    late_duplicates = [
        (*row[:4], row[4] + timedelta(days=2)) for row in rng.sample(pings, 60)
    ]
    invalid_positions = [
        (None, 0),
        (0, None),
        (math.nan, 0),
        (0, math.inf),
        (-math.inf, 0),
    ]
    pings += [
        *rng.sample(pings, 60),
        *late_duplicates,
        *_make_hot_key_pings(rng),
        *(
            ("clock", text, 100.0 + i, 200.0, MONDAY)
            for i, text in enumerate(EDGE_CASE_TIMESTAMPS)
        ),
        *(make_ping("1", MONDAY, x, y) for x, y in invalid_positions),
        make_ping(None, MONDAY, 0, 0),
        (None, None, None, None, datetime(1900, 1, 1)),
    ]
    rng.shuffle(pings)
    return pings
