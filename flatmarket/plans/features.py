"""Feature engineering for individual sales."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, weekday

from flatmarket.functions.dates import month_parts
from flatmarket.functions.geo import CITY_CENTER, planar_distance_km
from flatmarket.functions.size import size_features
from flatmarket.ml.clusters import Centers
from flatmarket.plans.metro import MetroNetwork


class Origin(NamedTuple):
    """Reference date and coordinates for the ``days_since_start`` and ``dist_center`` features."""

    first_date: datetime.date | None
    center_longitude: float = CITY_CENTER[0]
    center_latitude: float = CITY_CENTER[1]

    @classmethod
    def of(cls, sales: DataFrame) -> "Origin":
        return cls(sales.agg(F.min("date_mutation")).first()[0])


ORIGIN_SCHEMA = dict(zip(Origin._fields, ("date", "double", "double")))


def with_calendar_and_size(sales: DataFrame, origin: Origin) -> DataFrame:
    """Add calendar fields (Monday is day 0), the distance to the city centre and the size features."""
    return sales.withColumns(
        {
            **month_parts(),
            "day_of_week": weekday("date_mutation"),
            "days_since_start": datediff("date_mutation", lit(origin.first_date)),
            "dist_center": planar_distance_km(
                origin.center_longitude, origin.center_latitude
            ),
            **size_features(),
        }
    )


def with_all_features(
    sales: DataFrame, network: MetroNetwork, centers: Centers
) -> DataFrame:
    """Add all base model features: calendar, size, metro access and location cluster."""
    enriched_sales = with_calendar_and_size(sales, Origin.of(sales))
    return centers.assign(network.locate(enriched_sales)).drop("sq_distance")
