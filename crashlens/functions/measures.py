"""Casualty counts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def class_casualties(injured: Column, killed: Column) -> Column:
    """Injured plus killed for one road-user class; a null counter stays null."""
    return injured + killed


def total_casualties(pedestrians: Column, cyclists: Column, motorists: Column) -> Column:
    """All casualties of a collision; null when any class is null, so such rows fail cleaning."""
    return pedestrians + cyclists + motorists


def vulnerable_casualties(pedestrians: Column, cyclists: Column) -> Column:
    """Pedestrian plus cyclist casualties."""
    return pedestrians + cyclists


def casualty_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded quotient as a double; null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
