"""Band arithmetic for vegetation indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_bands(nir, red) -> Column:
    """Bands usable for an index: both present, non-negative and not both zero."""
    nir, red = _col(nir), _col(red)
    return nir.isNotNull() & red.isNotNull() & (nir >= 0) & (red >= 0) & ((nir + red) > 0)


def normalized_difference(nir, red) -> Column:
    """(nir - red) / (nir + red) as a double; NULL when the bands are not valid.

    With near infrared (B8) and red (B4) this is NDVI.
    """
    nir, red = _col(nir), _col(red)
    n = nir.cast("double")
    r = red.cast("double")
    return F.when(valid_bands(nir, red), (n - r) / (n + r))
