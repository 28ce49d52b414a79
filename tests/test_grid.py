"""Grid checks and neighbour counts against brute-force counting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shroud.operators import grid as ops
from shroud.plans import grid as plans

from conftest import assert_same


def brute(board):
    """Sums over all 3 x 3 windows of the board inside a border of zeros."""
    if not board or not board[0]:
        return board
    mines = np.array(board)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(mines, 1), (3, 3))
    return np.where(mines == 1, 9, windows.sum(axis=(2, 3))).tolist()


SCHEMA = "grid_id bigint, board array<array<int>>"
CASES = [
    ([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 1], [1, 1, 0, 0]],
     [[1, 9, 2, 1], [2, 3, 9, 2], [3, 9, 4, 9], [9, 9, 3, 1]], None),
    ([], [], None),
    ([[]], [[]], None),
    ([[1]], [[9]], None),
    ([[0]], [[0]], None),
    ([[0, 1, 0, 1, 0]], [[1, 9, 2, 9, 1]], None),
    ([[0], [1], [0], [1]], [[1], [9], [2], [9]], None),
    ([[1, 1], [1, 1]], [[9, 9], [9, 9]], None),
    ([[0, 0], [0, 0]], [[0, 0], [0, 0]], None),
    ([[0, 1], [1]], None, ("ragged", 1)),
    ([[0, 2]], None, ("bad_value", 0)),
    ([[0, 1], None], None, ("null_row", 1)),
    ([[0, None]], None, ("bad_value", 0)),
    ([[0, 1], [0, 3], [1]], None, ("bad_value", 1)),
    (None, None, ("null_board", None)),
]


def test_worked_boards(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(CASES)], SCHEMA)
    got = {r["grid_id"]: r for r in ops.board_neighbour_counts(df).collect()}
    for i, (board, counts, bad) in enumerate(CASES):
        r = got[i]
        if bad is None:
            assert r["valid"] and r["reason"] is None and r["counts"] == counts, i
        else:
            assert not r["valid"] and r["counts"] is None and r["reason"] == bad[0], i
    viol = {r["grid_id"]: (r["reason"], r["bad_row"]) for r in ops.board_violations(df).collect()}
    assert viol == {i: bad for i, (_, _, bad) in enumerate(CASES) if bad is not None}


def test_every_small_board_and_some_long_ones(spark):
    small = [[[n >> (3 * r + c) & 1 for c in range(3)] for r in range(3)] for n in range(512)]
    strips = np.random.default_rng(1).integers(0, 2, (4, 2, 90)).tolist()
    boards = list(enumerate(small + strips + [np.transpose(s).tolist() for s in strips]))
    df = spark.createDataFrame(boards, SCHEMA)
    got = {r["grid_id"]: r["counts"] for r in ops.board_neighbour_counts(df).collect()}
    assert got == {i: brute(b) for i, b in boards}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_round_trip_keeps_boards(spark, request, which):
    base = request.getfixturevalue(which)
    boards = spark.read.parquet(f"{base}/boards.parquet")
    valid = ops.checked_boards(boards).where(F.col("reason").isNull())
    want = {r["grid_id"]: r["board"] for r in valid.select("grid_id", "board").collect()}
    got = {r["grid_id"]: r["board"] for r in plans.board_round_trip(spark, base).collect()}
    assert got == want
    cells = plans.board_cells_from_boards(spark, base)
    assert cells.count() == sum(len(row) for b in want.values() for row in b)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_board_counts_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    rows = plans.board_neighbour_counts(spark, base).collect()
    boards = {r["grid_id"]: r["board"] for r in spark.read.parquet(f"{base}/boards.parquet").collect()}
    assert len(rows) == len(boards)
    for r in rows:
        if r["valid"]:
            assert r["counts"] == brute(boards[r["grid_id"]])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_large_grid_checks_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(plans.large_grid_validation(spark, base), plans.LARGE_GRID_VALIDATION_SQL, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_large_grid_counts_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    checks = {r["grid_id"]: r for r in plans.large_grid_validation(spark, base).collect()}
    cells = spark.read.parquet(f"{base}/board_cells.parquet").collect()
    grids = {}
    for c in cells:
        if checks[c["grid_id"]]["valid"]:
            g = checks[c["grid_id"]]
            grids.setdefault(c["grid_id"], [[0] * g["width"] for _ in range(g["height"])])
            grids[c["grid_id"]][c["row"]][c["col"]] = c["value"]
    want = {(gid, r, c): v for gid, b in grids.items()
            for r, line in enumerate(brute(b)) for c, v in enumerate(line)}
    got = {(r["grid_id"], r["row"], r["col"]): r["count"]
           for r in plans.large_grid_neighbour_counts(spark, base).collect()}
    assert got == want
    hist = plans.grid_count_histogram(spark, base).groupBy("grid_id").agg(F.sum("cells").alias("s"))
    for r in hist.collect():
        assert r["s"] == checks[r["grid_id"]]["height"] * checks[r["grid_id"]]["width"]


def test_large_grid_edges(spark):
    cells = [(1, r, c, 1 if (r, c) in {(0, 0), (2, 2)} else 0) for r in range(3) for c in range(3)]
    df = spark.createDataFrame(cells, "grid_id bigint, row int, col int, value int")
    got = {(r["row"], r["col"]): r["count"] for r in ops.large_grid_neighbour_counts(df).collect()}
    assert got == {(r, c): v for r, line in enumerate(brute([[1, 0, 0], [0, 0, 0], [0, 0, 1]]))
                   for c, v in enumerate(line)}


def test_strict_mode_fails_on_bad_board(spark):
    df = spark.createDataFrame([(1, [[0, 1]]), (2, [[0, 2]])], SCHEMA)
    assert ops.board_neighbour_counts(df.where("grid_id = 1"), strict=True).count() == 1
    with pytest.raises(Exception):
        ops.board_neighbour_counts(df, strict=True).collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_large_grid_counts_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(plans.large_grid_neighbour_counts(spark, base), plans.LARGE_GRID_NEIGHBOUR_COUNTS_SQL, base)
    assert_same(plans.grid_count_histogram(spark, base), plans.GRID_COUNT_HISTOGRAM_SQL, base)


def openings(counts: dict[tuple[int, int], int]) -> set[tuple[int, int, int, int]]:
    """By walking from cell to cell."""
    around = lambda cell: [(cell[0] + r, cell[1] + c) for r in (-1, 0, 1) for c in (-1, 0, 1)]
    left, found = {cell for cell, n in counts.items() if n == 0}, set()
    while left:
        first = min(left)
        area, edge = {first}, [first]
        while edge:
            edge = [c for cell in edge for c in around(cell) if c in left and not (c in area or area.add(c))]
        left -= area
        found.add((*first, len(area), len({c for cell in area for c in around(cell) if c in counts})))
    return found


@pytest.mark.parametrize("tile", [2, 5, 128])
def test_openings_of_winding_and_random_grids(spark, tile):
    rng = random.Random(tile)
    side = 23
    # walls of mines, open at alternating ends
    wall = lambda r, c: r % 4 == 3 and (c >= 5 if r % 8 == 3 else c < side - 5)
    winding = {(r, c): int(wall(r, c)) for r in range(side) for c in range(side)}
    grids = {-1: winding, 2: dict.fromkeys(winding, 1), 2**40: {(0, 0): 0}}
    grids |= {10 + i: {cell: int(rng.random() < share) for cell in winding} for i, share in enumerate((0.02, 0.06, 0.12))}
    cells = [(g, r, c, v) for g, values in grids.items() for (r, c), v in values.items()]
    counts = ops.large_grid_neighbour_counts(spark.createDataFrame(cells, "grid_id bigint, row int, col int, value int"))
    want = set()
    for r in counts.groupBy("grid_id").agg(F.collect_list(F.struct("row", "col", "count")).alias("cells")).collect():
        known = {(c["row"], c["col"]): c["count"] for c in r["cells"]}
        want |= {(r["grid_id"], *o) for o in openings(known)}
    assert any(o[0] == -1 and o[4] > side * side // 2 for o in want)
    assert {tuple(r) for r in ops.grid_openings(counts, tile).collect()} == want
    assert ops.grid_openings(counts.limit(0), tile).collect() == []


def test_openings_hold_all_cells_without_mines(spark, odd):
    zeros = {r["grid_id"]: r["zeros"] for r in plans.grid_openings(spark, odd).groupBy("grid_id").agg(F.sum("zeros").alias("zeros")).collect()}
    assert zeros == {r["grid_id"]: r["cells"] for r in plans.grid_count_histogram(spark, odd).where("count = 0").collect()}
