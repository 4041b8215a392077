"""Column expressions for fuel cost and net earnings."""

from __future__ import annotations

import math

from pyspark.sql import Column

from faretally.functions.columns import ColumnOrName, as_column

# Default fuel economy (distance per unit of fuel), used when a cab's own value is unknown.
DISTANCE_PER_UNIT = 21.3


def check_distance_per_unit(distance_per_unit: float) -> None:
    """Raise ``ValueError`` unless the fuel economy is positive and finite."""
    if not 0 < distance_per_unit < math.inf:
        raise ValueError(f"distance_per_unit must be positive, got {distance_per_unit}")


def fuel_cost(
    distance_per_unit: float | Column = DISTANCE_PER_UNIT,
    distance: ColumnOrName = "distance",
    price: ColumnOrName = "price",
) -> Column:
    """Return the unrounded fuel cost for a distance."""
    if not isinstance(distance_per_unit, Column):
        check_distance_per_unit(distance_per_unit)
    return as_column(price) * (as_column(distance) / distance_per_unit)


def net_earnings(
    distance_per_unit: float | Column = DISTANCE_PER_UNIT,
    earnings: ColumnOrName = "earnings",
    distance: ColumnOrName = "distance",
    price: ColumnOrName = "price",
) -> Column:
    """Return earnings minus fuel cost as ``net_earnings``, preserving negative values and NaN."""
    net = as_column(earnings) - fuel_cost(distance_per_unit, distance, price)
    return net.alias("net_earnings")
