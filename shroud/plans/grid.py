"""Grid jobs over ``boards`` (nested lists) and ``board_cells`` (cell rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators import grid as ops
from shroud.sources.stored import materialize
from shroud.sources.tables import read_table


def _boards(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "boards")


def board_neighbour_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts per board; malformed boards quarantined with their reason."""
    return ops.board_neighbour_counts(_boards(spark, base))


def board_violations(spark: SparkSession, base: str) -> DataFrame:
    """Malformed boards with the first rule broken, written as a quarantine table."""
    return materialize(spark, ops.board_violations(_boards(spark, base)), "board_quarantine")


def board_cells_from_boards(spark: SparkSession, base: str) -> DataFrame:
    """One row per cell of every valid board."""
    return ops.board_cells(_boards(spark, base))


def board_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Valid boards rebuilt from their cells, shape kept."""
    boards = _boards(spark, base)
    return ops.rebuild_boards(ops.board_cells(boards), ops.board_shapes(boards))


def large_grid_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per-grid checks of the cell table, written so invalid grids stay quarantined."""
    return materialize(
        spark, ops.large_grid_validation(read_table(spark, base, "board_cells")), "grid_checks"
    )


def valid_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells of the grids the per-grid checks mark valid."""
    checks = large_grid_validation(spark, base)
    ids = checks.where(F.col("valid")).select("grid_id")
    return read_table(spark, base, "board_cells").join(ids, "grid_id", "left_semi")


def large_grid_neighbour_counts(spark: SparkSession, base: str) -> DataFrame:
    """Neighbour-mine count for every cell of the valid large grids."""
    return ops.large_grid_neighbour_counts(valid_cells(spark, base))


def grid_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Cells per neighbour count for every valid large grid."""
    return ops.grid_count_histogram(large_grid_neighbour_counts(spark, base))


def grid_openings(spark: SparkSession, base: str) -> DataFrame:
    """The areas of each valid large grid that a single click uncovers."""
    return ops.grid_openings(large_grid_neighbour_counts(spark, base))


# Reference SQL (DuckDB dialect) for the per-grid checks of the cell table.
LARGE_GRID_VALIDATION_SQL = """
WITH p AS (
  SELECT grid_id, row, col, count(*) AS k,
         count(*) FILTER (WHERE value NOT IN (0, 1)) AS bad
  FROM board_cells GROUP BY ALL
), g AS (
  SELECT grid_id, CAST(max(row) + 1 AS INTEGER) AS height, CAST(max(col) + 1 AS INTEGER) AS width,
         sum(k)::BIGINT AS cells, count(*)::BIGINT AS positions, sum(bad)::BIGINT AS bad_values,
         sum(CASE WHEN row < 0 OR col < 0 THEN k ELSE 0 END)::BIGINT AS bad_positions
  FROM p GROUP BY grid_id
)
SELECT grid_id, height, width, cells, height::BIGINT * width - positions AS missing,
       cells - positions AS repeated, bad_values, bad_positions,
       (height::BIGINT * width - positions = 0 AND cells = positions AND bad_values = 0
        AND bad_positions = 0) AS valid
FROM g
"""

# Neighbour counts of valid large grids as a band self-join of the cells.
LARGE_GRID_NEIGHBOUR_COUNTS_SQL = f"""
WITH checks AS ({LARGE_GRID_VALIDATION_SQL}),
cells AS (SELECT c.* FROM board_cells c JOIN checks k USING (grid_id) WHERE k.valid),
mines AS (SELECT grid_id, row, col FROM cells WHERE value = 1),
around AS (
  SELECT c.grid_id, c.row, c.col, c.value, count(m.grid_id) AS n
  FROM cells c LEFT JOIN mines m
    ON m.grid_id = c.grid_id AND abs(m.row - c.row) <= 1 AND abs(m.col - c.col) <= 1
   AND NOT (m.row = c.row AND m.col = c.col)
  GROUP BY ALL
)
SELECT grid_id, row, col, CAST(CASE WHEN value = 1 THEN 9 ELSE n END AS INTEGER) AS count
FROM around
"""

GRID_COUNT_HISTOGRAM_SQL = f"""
SELECT grid_id, count, count(*)::BIGINT AS cells
FROM ({LARGE_GRID_NEIGHBOUR_COUNTS_SQL}) GROUP BY ALL
"""
