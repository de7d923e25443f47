"""Join points to a materialised tile table, using a broadcast or salted join based on its size."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Point
from dwellgrid.functions.numbers import sum_if
from dwellgrid.operators.partitioning import ROWS_PER_SALT, get_shuffle_partitions
from dwellgrid.operators.tiles import TILE_KEY, tile_size_at, tile_of
from dwellgrid.sources.scratch import materialise_with_metric

# The table is broadcast only if its measured size is below this threshold.
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# Otherwise a tile is salted if its points exceed this fraction of an average task's rows.
_TASK_SHARE = 0.25
# Fraction of points sampled to detect skewed tiles. Affects load balancing only.
_SAMPLE_FRACTION = 1 / 64

# Target build-side size per task in a shuffle hash join.
_HASHED_BYTES = 32 * 1024 * 1024

# Memory per point in the broadcast set of tile keys, including the overhead of building it.
_LISTED_TILE_BYTES = 96

_JOIN_KEY = ["item_x", "item_y", "item_salt"]


class TileLookup:
    """Lookup table of ``item`` structs keyed by ``level``, ``tile_x`` and ``tile_y``.

    ``row_bytes`` estimates the size of each row. A table too large to broadcast is shuffled once,
    replicating only the skewed tiles. Skew detection needs an extra scan of the points, so they
    are materialised first unless the caller marks them as ``stored`` (cheap to scan twice). A
    streaming DataFrame, unlike its micro-batches, cannot be counted and is joined without
    replication. If there are few materialised points, as is common for a single batch, only the
    tiles that contain points are shuffled.
    """

    def __init__(
        self, df: DataFrame, tile_size: float, row_bytes: Column, broadcast_limit: int
    ):
        self._tile_size = tile_size
        self._broadcast_limit = broadcast_limit
        size_metrics = (F.sum(row_bytes), sum_if(F.col("level") > 0, row_bytes))
        self._rows, (levels, total_bytes, coarse_bytes) = materialise_with_metric(
            df.select("level", *TILE_KEY, "item"),
            F.struct(F.collect_set("level"), *map(F.zeroifnull, size_metrics)),
        )
        self.levels = sorted(levels) or [0]
        self._n_hash_tables = math.ceil(total_bytes / _HASHED_BYTES)
        # Size the few coarse tiles separately so they can be broadcast, avoiding extra shuffles.
        self._is_small = {
            level: (coarse_bytes if level else total_bytes) <= broadcast_limit
            for level in self.levels
        }

    def join_items(
        self, points: DataFrame, point: Point, condition: Column, how: str
    ) -> DataFrame:
        """Join each point to every ``item`` in its tile that meets ``condition`` (one level only)."""
        (level,) = self.levels
        points, pruning_points = self._rereadable(points)
        points, tiles, join_keys = self._sides(points, point, level, pruning_points)
        joined = points.join(
            self._hinted(tiles, level),
            [*_tile_join_conditions(join_keys), condition],
            how,
        )
        return joined.drop(*_JOIN_KEY, "point_salt")

    def with_items(
        self,
        points: DataFrame,
        point: Point,
        stored: bool = False,
        narrow: Callable[[str], Column] = F.col,
    ) -> DataFrame:
        """Add an ``items`` array with the items in each point's tiles across all levels.

        ``narrow`` takes the name of one level's array column and returns the part to keep; it is
        applied before any further shuffle. ``stored`` points are raw feeds that would spill if
        sorted, so they use a shuffle hash join with enough partitions to keep hash tables small.
        """
        points, pruning_points = self._rereadable(points, stored)
        item_cols = [f"items_{level}" for level in self.levels]
        for level, item_col in zip(self.levels, item_cols):
            points, tiles, join_keys = self._sides(points, point, level, pruning_points)
            strategy = "merge"
            if stored and not self._is_small[level]:
                strategy = "shuffle_hash"
                n_partitions = max(get_shuffle_partitions(points), self._n_hash_tables)
                points = points.repartition(n_partitions, *join_keys.values())
                tiles = tiles.repartition(n_partitions, *join_keys)
            items_by_tile = tiles.groupBy(*join_keys).agg(
                F.collect_list("item").alias(item_col)
            )
            points = points.join(
                self._hinted(items_by_tile, level, strategy),
                _tile_join_conditions(join_keys),
                "left",
            )
            points = points.withColumn(item_col, narrow(item_col)).drop(
                *_JOIN_KEY, "point_salt"
            )
        items = F.concat(*(F.coalesce(item_col, F.array()) for item_col in item_cols))
        return points.withColumn("items", items).drop(*item_cols)

    def _rereadable(
        self, points: DataFrame, stored: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Materialise the points if needed and return ``(points, pruning_points)``.

        ``pruning_points`` is the same DataFrame if it was materialised and is small enough to
        broadcast its tile keys, otherwise ``None``.
        """
        if stored or points.isStreaming or all(self._is_small.values()):
            return points, None
        points, n_points = materialise_with_metric(points, F.count("*"))
        return points, (
            points if n_points * _LISTED_TILE_BYTES < self._broadcast_limit else None
        )

    def _hinted(
        self, tiles: DataFrame, level: int, strategy: str = "merge"
    ) -> DataFrame:
        return tiles.hint("broadcast" if self._is_small[level] else strategy)

    def _sides(
        self,
        points: DataFrame,
        point: Point,
        level: int,
        pruning_points: DataFrame | None,
    ) -> tuple[DataFrame, DataFrame, dict[str, Column]]:
        """Return the points, tiles and join keys for one level, salted if needed."""
        size = tile_size_at(F.lit(level), self._tile_size)
        tile_x = tile_of(point.x, size)
        tile_y = tile_of(point.y, size)
        tiles = self._rows.filter(F.col("level") == level).drop("level")
        tiles = tiles.withColumnsRenamed(dict(zip(TILE_KEY, _JOIN_KEY)))
        join_keys = {"item_x": tile_x, "item_y": tile_y}
        if self._is_small[level]:
            return points, tiles, join_keys

        point_tile_hash = F.xxhash64(tile_x, tile_y)
        item_tile_hash = F.xxhash64("item_x", "item_y")
        if pruning_points is not None:
            occupied_tiles = pruning_points.select(
                point_tile_hash.alias("visited")
            ).hint("broadcast")
            tiles = tiles.join(
                occupied_tiles, item_tile_hash == F.col("visited"), "left_semi"
            )
        salt_counts = (
            {} if points.isStreaming else _find_skewed_tiles(points, point_tile_hash)
        )
        point_salt = F.pmod(
            F.hash(*points.columns), _n_salts(point_tile_hash, salt_counts)
        )
        item_salts = F.sequence(F.lit(0), _n_salts(item_tile_hash, salt_counts) - 1)
        return (
            points.withColumn("point_salt", point_salt),
            tiles.withColumn("item_salt", F.explode(item_salts)),
            {**join_keys, "item_salt": F.col("point_salt")},
        )


def _tile_join_conditions(join_keys: dict[str, Column]) -> list[Column]:
    return [F.col(name) == value for name, value in join_keys.items()]


def _find_skewed_tiles(points: DataFrame, tile_hash: Column) -> dict[int, int]:
    """Return the salt count for each skewed tile, limited to a few tiles per shuffle partition."""
    max_skewed_tiles = math.ceil(get_shuffle_partitions(points) / _TASK_SHARE)
    sample = points.select(tile_hash.alias("tile")).sample(_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("tile")
        .count()
        .orderBy(F.desc("count"))
        .take(max_skewed_tiles + 1)
    )
    samples_per_salt = max(
        counts.pop(None, 0) / max_skewed_tiles, ROWS_PER_SALT * _SAMPLE_FRACTION
    )
    return {
        key: math.ceil(count / samples_per_salt)
        for key, count in counts.items()
        if count > samples_per_salt
    }


def _n_salts(tile_hash: Column, salt_counts: dict[int, int]) -> Column:
    if not salt_counts:
        return F.lit(1)
    salt_count_map = F.map_from_arrays(
        F.lit([*salt_counts]), F.lit([*salt_counts.values()])
    )
    # Spark map lookups are linear, so check set membership first to skip non-skewed tiles.
    return F.when(tile_hash.isin(*salt_counts), salt_count_map[tile_hash]).otherwise(1)
