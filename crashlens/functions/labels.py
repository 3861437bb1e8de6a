"""Map-marker labels for sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker colours by casualties per incident: red, yellow, green.
SEVERE_COLOR = "#FF1C1C"
MODERATE_COLOR = "#ffea00"
MILD_COLOR = "#66ff00"

# Base of the place link and the locality appended to a site title.
PLACE_URL = "https://www.google.com/maps/place/"
LOCALITY = "New York, NY"


def severity_color(ratio: Column, severe: float = 0.2, moderate: float = 0.1) -> Column:
    """Red at ``severe`` or more casualties per incident, yellow at ``moderate``, else green."""
    return (
        F.when(ratio >= severe, F.lit(SEVERE_COLOR))
        .when(ratio >= moderate, F.lit(MODERATE_COLOR))
        .otherwise(F.lit(MILD_COLOR))
    )


def volume_size(incidents: Column, large: int = 600, medium: int = 400) -> Column:
    """Marker size by incident count: ``large``, ``medium`` or ``small``."""
    return (
        F.when(incidents >= large, F.lit("large"))
        .when(incidents >= medium, F.lit("medium"))
        .otherwise(F.lit("small"))
    )


def site_title(street0: Column, street1: Column) -> Column:
    """``A & B``; the separator stays when the second name is empty."""
    return F.concat(street0, F.lit(" & "), F.coalesce(street1, F.lit("")))


def place_link(title: Column, locality: str = LOCALITY) -> Column:
    """Place URL for a title, not URL-encoded."""
    return F.concat(F.lit(PLACE_URL), title, F.lit(", " + locality))
