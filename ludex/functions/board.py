"""Noughts-and-crosses boards as column expressions.

A board is a 9-character row-major string, blank ``-``, with cell = 3*row + col. Inside a
replay a board is carried as two 9-bit masks (one per mark) so that running state is a
window ``bit_or`` and every test stays in generated JVM code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "-"

# The eight winning lines (three rows, three columns, two diagonals) as cell triples.
LINES = [(0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8), (0, 4, 8), (2, 4, 6)]
LINE_MASKS = [sum(1 << c for c in line) for line in LINES]
FULL_MASK = (1 << 9) - 1


def cell_bit(cell: Column) -> Column:
    """1 << cell for on-board cells, else 0 (null and off-board cells set no bit)."""
    return F.when(cell.between(0, 8), F.call_function("shiftleft", F.lit(1), cell)).otherwise(F.lit(0))


def has_line(mask: Column) -> Column:
    """True when the mask covers one of the eight lines."""
    return reduce(lambda a, b: a | b, [(mask.bitwiseAND(F.lit(m)) == F.lit(m)) for m in LINE_MASKS])


def line_on_board(board: Column, mark: str) -> Column:
    """True when ``mark`` has one of the eight lines on a board."""
    at = lambda cell: F.substring(board, cell + 1, 1) == F.lit(mark)
    return reduce(lambda a, b: a | b, [at(a) & at(b) & at(c) for a, b, c in LINES])


def board_from_masks(x_mask: Column, o_mask: Column) -> Column:
    """Render two masks as a board string."""
    cells = [
        F.when(x_mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit("X"))
        .when(o_mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit("O"))
        .otherwise(F.lit(BLANK))
        for i in range(9)
    ]
    return F.concat(*cells)


def other_mark(mark: Column) -> Column:
    return F.when(mark == F.lit("X"), F.lit("O")).otherwise(F.lit("X"))


def set_cell(board: Column, cell: Column, mark: Column) -> Column:
    """Board with ``cell`` set to ``mark``."""
    return F.overlay(board, mark, cell + F.lit(1), F.lit(1))


def empty_cells(board: Column) -> Column:
    """Array of the blank cells of a board, ascending."""
    return F.filter(F.sequence(F.lit(0), F.lit(8)), lambda i: F.substring(board, i + 1, 1) == F.lit(BLANK))


def o_result(winner: Column) -> Column:
    """Result from O's side: +1 O win, -1 X win, 0 draw; null when the game did not end."""
    return (
        F.when(winner == F.lit("O"), F.lit(1))
        .when(winner == F.lit("X"), F.lit(-1))
        .when(winner == F.lit("draw"), F.lit(0))
    )
