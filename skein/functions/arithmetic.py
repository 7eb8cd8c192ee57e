"""Rank and distance arithmetic as column expressions.

Division is guarded with ``try_divide`` so that an empty graph yields NULL rather than a
division-by-zero error under ANSI mode.  Unreached distances are positive infinity, never an
integer sentinel that could overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def reciprocal(n: Column) -> Column:
    """1 / n as a double, NULL when n is 0."""
    return F.try_divide(F.lit(1.0), n.cast("double"))


def contribution(rank: Column, degree: Column) -> Column:
    """A vertex's share of rank sent along each of its out-edges."""
    return F.try_divide(rank, degree.cast("double"))


def damped(total: Column, init: Column, damping: float) -> Column:
    """(1 - a) * init + a * total: the damped PageRank update."""
    return F.lit(1.0 - damping) * init + F.lit(damping) * total


def relax(current: Column, via: Column, weight: Column | None = None) -> Column:
    """The smaller of the current distance and the distance through a neighbour.

    ``via + weight`` (or ``via + 1`` for hop counts); NULL inputs count as unreached.
    """
    step = F.lit(1) if weight is None else weight
    candidate = via + step
    return F.least(F.coalesce(current, F.lit(INFINITY)), F.coalesce(candidate, F.lit(INFINITY)))


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy
