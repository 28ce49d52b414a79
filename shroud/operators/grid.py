"""Neighbouring-mine counts on grids.

Two shapes of input: a submitted board as one nested list per row (small,
checked and counted inside its own row with array functions, no shuffle),
and large grids stored as one row per cell (counted with a distributed
stencil: each mine emits its eight neighbour positions, the emissions are
counted per position, and the counts meet the cells in an equi-join on
(grid_id, row, col), which spreads even one huge grid over all partitions).
A mine cell becomes 9; any other cell the number of mines around it.  The areas
without neighbouring mines are solved square by square and joined along the edges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.operators.graph import connected_components, spanning_links
from shroud.sources.stored import materialize

# Offsets of the eight neighbours (row, column), the cell itself excluded.
NEIGHBOUR_OFFSETS = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]
MINE = 9


def board_check(board: Column) -> tuple[Column, Column]:
    """(reason, bad_row) of the first rule a nested-list board breaks, else nulls.

    Rows are checked in order; within a row: non-null, same length as the
    first row, every cell 0 or 1 (null is not).  A null board is 'null_board'.
    """
    width = F.size(F.get(board, 0))

    def row_status(row: Column, i: Column) -> Column:
        bad_cell = F.exists(row, lambda c: c.isNull() | ~c.isin(0, 1))
        status = (
            F.when(row.isNull(), F.lit("null_row"))
            .when(F.size(row) != width, F.lit("ragged"))
            .when(bad_cell, F.lit("bad_value"))
        )
        return F.struct(status.alias("reason"), i.alias("bad_row"))

    first_bad = F.get(
        F.filter(F.transform(board, row_status), lambda s: s["reason"].isNotNull()), 0
    )
    reason = F.when(board.isNull(), F.lit("null_board")).otherwise(first_bad["reason"])
    bad_row = F.when(board.isNotNull(), first_bad["bad_row"])
    return reason, bad_row


def neighbour_board(board: Column) -> Column:
    """The counts board of a valid board, same shape ([] and [[]] kept)."""

    def cell(v: Column, r: Column, c: Column) -> Column:
        around = F.lit(0)
        for dr, dc in NEIGHBOUR_OFFSETS:
            around = around + F.coalesce(F.get(F.get(board, r + dr), c + dc), F.lit(0))
        return F.when(v == 1, F.lit(MINE)).otherwise(around)

    return F.transform(board, lambda row, r: F.transform(row, lambda v, c: cell(v, r, c)))


def checked_boards(boards: DataFrame) -> DataFrame:
    reason, bad_row = board_check(F.col("board"))
    return boards.withColumn("reason", reason).withColumn("bad_row", bad_row)


def board_neighbour_counts(boards: DataFrame, strict: bool = False) -> DataFrame:
    """Counts per board; invalid boards get a reason, or, when ``strict``,
    fail the job."""
    checked = checked_boards(boards)
    valid = F.col("reason").isNull()
    if strict:
        checked = checked.withColumn(
            "reason",
            F.when(valid, F.col("reason")).otherwise(
                F.raise_error(F.concat(F.lit("invalid board "), F.col("grid_id").cast("string"),
                                       F.lit(": "), F.col("reason")))
            ),
        )
    return checked.select(
        "grid_id",
        F.when(valid, neighbour_board(F.col("board"))).alias("counts"),
        valid.alias("valid"),
        "reason",
    )


def board_violations(boards: DataFrame) -> DataFrame:
    return checked_boards(boards).where(F.col("reason").isNotNull()).select(
        "grid_id", "reason", "bad_row"
    )


def board_cells(boards: DataFrame) -> DataFrame:
    """One row per cell of every valid board."""
    valid = checked_boards(boards).where(F.col("reason").isNull())
    rows = valid.select("grid_id", F.posexplode("board").alias("row", "cells"))
    return rows.select(
        "grid_id", "row", F.posexplode("cells").alias("col", "value")
    ).select("grid_id", F.col("row").cast("int"), F.col("col").cast("int"), "value")


def board_shapes(boards: DataFrame) -> DataFrame:
    valid = checked_boards(boards).where(F.col("reason").isNull())
    return valid.select(
        "grid_id",
        F.size("board").alias("height"),
        F.coalesce(F.size(F.get(F.col("board"), 0)), F.lit(0)).alias("width"),
    )


def rebuild_boards(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Nested-list boards from cell rows, ordered by row then col, with each
    board's shape taken from ``shapes`` so boards without cells keep it."""
    rows = cells.groupBy("grid_id", "row").agg(
        F.array_sort(F.collect_list(F.struct("col", "value"))).alias("cells")
    )
    rows = rows.select("grid_id", "row", F.transform("cells", lambda c: c["value"]).alias("cells"))
    grids = rows.groupBy("grid_id").agg(F.map_from_entries(F.collect_list(F.struct("row", "cells"))).alias("m"))
    joined = shapes.join(grids, "grid_id", "left")
    board = F.when(
        F.col("height") > 0,
        F.transform(
            F.sequence(F.lit(0), F.col("height") - 1),
            lambda r: F.coalesce(F.col("m")[r], F.array().cast("array<int>")),
        ),
    ).otherwise(F.array().cast("array<array<int>>"))
    return joined.select("grid_id", board.alias("board"))


# ------------------------------------------------------------ large grids

def large_grid_validation(cells: DataFrame) -> DataFrame:
    """Per grid: shape, cell rows, missing and repeated positions, bad cells.

    Cells are first counted per position (spreading a hot grid over the
    shuffle by row and col), then per grid with a partial aggregation.
    """
    per_position = cells.groupBy("grid_id", "row", "col").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(~F.col("value").isin(0, 1)).alias("bad"),
    )
    per_grid = per_position.groupBy("grid_id").agg(
        (F.max("row") + 1).cast("int").alias("height"),
        (F.max("col") + 1).cast("int").alias("width"),
        F.sum("k").cast("bigint").alias("cells"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("bad").cast("bigint").alias("bad_values"),
        F.sum(F.when((F.col("row") < 0) | (F.col("col") < 0), F.col("k")).otherwise(0))
        .cast("bigint")
        .alias("bad_positions"),
    )
    missing = (F.col("height").cast("bigint") * F.col("width") - F.col("positions"))
    repeated = F.col("cells") - F.col("positions")
    return per_grid.select(
        "grid_id", "height", "width", "cells",
        missing.alias("missing"), repeated.alias("repeated"), "bad_values", "bad_positions",
        ((missing == 0) & (repeated == 0) & (F.col("bad_values") == 0)
         & (F.col("bad_positions") == 0)).alias("valid"),
    )


def large_grid_neighbour_counts(cells: DataFrame) -> DataFrame:
    """Counts for every cell of ``cells`` (cells of valid grids only)."""
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for dr, dc in NEIGHBOUR_OFFSETS])
    emitted = (
        cells.where(F.col("value") == 1)
        .select("grid_id", "row", "col", F.explode(offsets).alias("o"))
        .select(
            "grid_id",
            (F.col("row") + F.col("o.dr")).alias("row"),
            (F.col("col") + F.col("o.dc")).alias("col"),
        )
        .groupBy("grid_id", "row", "col")
        .agg(F.count(F.lit(1)).alias("around"))
    )
    joined = cells.join(emitted, ["grid_id", "row", "col"], "left")
    count = F.when(F.col("value") == 1, F.lit(MINE)).otherwise(
        F.coalesce(F.col("around"), F.lit(0))
    )
    return joined.select("grid_id", "row", "col", count.cast("int").alias("count"))


def grid_count_histogram(counts: DataFrame) -> DataFrame:
    return counts.groupBy("grid_id", "count").agg(F.count(F.lit(1)).alias("cells"))


# --------------------------------------------------------------- openings

TILE = 128  # cells on each side of the squares that tasks solve
STEPS = ((0, 1), (1, -1), (1, 0), (1, 1))  # from a cell to half of those it touches


def grid_openings(counts: DataFrame, tile: int = TILE) -> DataFrame:
    """The areas that one click uncovers: ``grid_id, row, col, zeros, uncovered``.

    An opening is a largest set of touching cells with count 0, named by its first
    cell; it uncovers its own cells and those with a count that touch one of them.
    ``counts`` holds every cell of each grid, as ``large_grid_neighbour_counts``
    returns them.  A grid without a count of 0 has no row.

    Tasks solve squares of ``tile`` cells a side, each with the cells around it, so
    neighbouring squares know some cells both.  An area that crosses an edge is found
    in pieces, which are linked by these cells and joined as components of a graph
    that has no cells from the inside of squares.  No grid is gathered in one place.
    """
    squares = lambda c: F.array_distinct(F.array(F.expr(f"greatest({c} - 1, 0) div {tile}"), F.expr(f"({c} + 1) div {tile}")))
    dealt = (
        counts.where(F.col("count") < MINE)
        .withColumn("square_row", F.explode(squares("row")))
        .withColumn("square_col", F.explode(squares("col")))
    )

    def solve(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        found = square_areas(cells, key[1] * tile - 1, key[2] * tile - 1, tile + 2)
        return found.assign(grid_id=key[0])

    schema = "grid_id bigint, kind string, row int, col int, other_row int, other_col int, zeros bigint, around bigint"
    solved = dealt.groupBy("grid_id", "square_row", "square_col").applyInPandas(solve, schema)
    parts = materialize(counts.sparkSession, solved, "grid_areas").withColumn("area", F.struct("grid_id", "row", "col"))
    other = F.struct("grid_id", F.col("other_row").alias("row"), F.col("other_col").alias("col"))
    roots = connected_components(parts.where("kind = 'link'").select("area", other.alias("other")))
    whole = parts.join(roots.withColumnRenamed("node", "area"), "area", "left").withColumn("opening", F.coalesce("component", "area"))

    sizes = whole.where("kind = 'area'").groupBy("opening").agg(F.sum("zeros").alias("zeros"), F.sum("around").alias("around"))
    between = whole.where("kind = 'between'").select("opening", "other_row", "other_col").distinct()
    further = between.groupBy("opening").agg(F.count(F.lit(1)).alias("further"))
    return sizes.join(further, "opening", "left").select(
        "opening.*", "zeros", (F.col("zeros") + F.col("around") + F.coalesce("further", F.lit(0))).alias("uncovered")
    )


def square_areas(cells: pd.DataFrame, top: int, left: int, side: int) -> pd.DataFrame:
    """The areas of cells with count 0 in a square of ``side`` cells, of which the
    outermost belong to other squares.

    Rows of three kinds: an ``area`` with its own cells and the counted cells that
    touch no other area here; a ``link`` to each cell that another square knows, too;
    and a counted cell ``between`` this area and another one, which may be the same.
    """
    counts = np.full((side, side), MINE)
    counts[cells["row"] - top, cells["col"] - left] = cells["count"]
    zero = counts == 0
    place = np.arange(side * side).reshape(side, side)
    ends = []
    for down, right in STEPS:
        here = np.s_[: side - down, max(0, -right) : side - max(0, right)]
        there = np.s_[down:, max(0, right) : side + min(0, right)]
        both = zero[here] & zero[there]
        ends.append((place[here][both], place[there][both]))
    area = place.ravel().copy()
    moved, first = spanning_links(*(np.concatenate(e) for e in zip(*ends)))
    area[moved] = first
    area = np.where(zero, area.reshape(side, side), -1)

    inner = np.s_[1:-1, 1:-1]
    near = np.stack([area[1 + r : side - 1 + r, 1 + c : side - 1 + c] for r, c in NEIGHBOUR_OFFSETS])
    counted = (counts[inner] > 0) & (counts[inner] < MINE) & (near.max(0) >= 0)
    alone = near.max(0) == np.where(near < 0, side * side, near).min(0)
    zeros = np.bincount(area[inner][zero[inner]], minlength=side * side)
    around = np.bincount(near.max(0)[counted & alone], minlength=side * side)

    known = zero.copy()
    known[2:-2, 2:-2] = False
    linked = known & (area != place)
    several = counted & ~alone
    touching = np.stack([near[:, several], np.broadcast_to(place[inner][several], (len(near), several.sum()))], axis=-1).reshape(-1, 2)
    touching = np.unique(touching[touching[:, 0] >= 0], axis=0)
    names = np.unique(area[zero])
    kinds = [("area", names, names), ("link", area[linked], place[linked]), ("between", *touching.T)]
    return pd.concat([
        pd.DataFrame({
            "kind": kind, "row": a // side + top, "col": a % side + left, "other_row": b // side + top, "other_col": b % side + left,
            "zeros": zeros[a], "around": around[a],
        })
        for kind, a, b in kinds
    ])
