"""Column expressions for gender codes and age bands."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Gender codes used in reports, and the boundaries between age bands.
GENDER_CODES = {"male": "M", "female": "F"}
AGE_EDGES = (18, 35, 50)


def gender_code(
    gender: Column, codes: Sequence[str] = tuple(GENDER_CODES.values())
) -> Column:
    """Normalise an upper- or lowercase value to one of ``codes``, or null if none matches."""
    return coalesce(
        *(when(gender.isin(code.upper(), code.lower()), code) for code in codes)
    )


def age_band_labels(edges: Sequence[int] = AGE_EDGES) -> list[str]:
    """Return the age band labels in ascending order, by default ``0-18``, ``18-35``, ``35-50`` and ``50+``."""
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"age edges must be given in rising order, got {edges!r}")
    return [f"{low}-{high}" for low, high in pairwise((0, *edges))] + [f"{edges[-1]}+"]


def age_band(age: Column, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Map an age to its band, preserving nulls. Lower bounds are inclusive; the first band is unbounded below."""
    *bounded_labels, last_label = age_band_labels(edges)
    band = when(age >= edges[-1], last_label)
    for edge, label in zip(edges, bounded_labels):
        band = band.when(age < edge, label)
    return band
