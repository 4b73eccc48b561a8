"""Apartment size features."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from flatmarket.functions.numeric import flag, replace_zero_with_one

# Surface area bins in square metres: (exclusive lower bound, inclusive upper bound).
SURFACE_CLASSES = {
    "small": (9.0, 40.0),
    "medium": (40.0, 80.0),
    "large": (80.0, float("inf")),
}
LARGE_MIN_ROOMS = 4


def surface_class(surface: Column) -> Column:
    return coalesce(
        *[
            when((surface > low) & (surface <= high), name)
            for name, (low, high) in SURFACE_CLASSES.items()
        ]
    )


def size_features() -> dict[str, Column]:
    surface = col("surface_reelle_bati")
    n_rooms = col("nombre_pieces_principales")
    return {
        "surface_per_piece": surface / replace_zero_with_one(n_rooms),
        "is_studio": flag(n_rooms == 1),
        "is_large": flag(n_rooms >= LARGE_MIN_ROOMS),
        "surface_category": surface_class(surface),
    }
