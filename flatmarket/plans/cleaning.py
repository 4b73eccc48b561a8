"""From raw register rows to clean apartment sales, and from the national station list to the city's.

A sale goes through these steps:

1. It is a *candidate* if it is the plain sale of an apartment of more than 9 square metres.
2. A missing price is *filled* with the median price of the candidates in its postal code.
3. It is *complete* if nothing else is missing, and then gets its price per square metre.
4. It is *clean* if that price lies inside a fence around the quartiles of all complete sales.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from flatmarket import schemas
from flatmarket.functions.dates import parse_date
from flatmarket.functions.geo import insee_to_postal
from flatmarket.functions.numeric import nan_to_null, replace_zero_with_one
from flatmarket.operators.joins import Lookup
from flatmarket.operators.quantiles import (
    Quantile,
    compute_column_quantiles,
    compute_exact_quantiles,
)
from flatmarket.operators.reshape import stack
from flatmarket.scratch import materialize
from flatmarket.sources.tables import require_columns

# What the register calls an apartment and a plain sale, and the start of the city's town names.
APARTMENT = "Appartement"
PLAIN_SALE = "Vente"
CITY_PREFIX = "Paris"
# A dwelling must be larger than this, in square metres.
MIN_SURFACE = 9
# Width of the fence in quartile ranges. It is tighter above, where block sales inflate the prices.
LOWER_IQR_MULTIPLIER = 1.5
UPPER_IQR_MULTIPLIER = 1.0

PRICE = "valeur_fonciere"
PRICE_M2 = "price_per_sqrtm"
SOURCE_COLUMNS = [
    name for name in schemas.SALE if name not in ("type_local", "nature_mutation")
]
CLEAN_COLUMNS = [*SOURCE_COLUMNS, PRICE_M2]


def build_candidate_filters() -> dict[str, Column]:
    """The tests of step 1, in order. Text is compared exactly."""
    return {
        "apartment": col("type_local") == APARTMENT,
        "sale": col("nature_mutation") == PLAIN_SALE,
        "surface": (col("surface_reelle_bati") > MIN_SURFACE)
        & ~isnan("surface_reelle_bati"),
    }


def select_candidates(register: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Step 1, in the columns of ``schemas.SALE`` and those to ``keep``. NaN becomes null, 0 rooms 1."""
    require_columns(register, schemas.SALE)
    apartment, sale, surface = build_candidate_filters().values()
    values = {
        name: nan_to_null(name)
        for name, data_type in schemas.SALE.items()
        if data_type == "double"
    }
    values["nombre_pieces_principales"] = replace_zero_with_one(
        values["nombre_pieces_principales"]
    )
    return (
        register.filter(apartment & sale & surface)
        .select(*keep, *schemas.SALE)
        .withColumns(values)
    )


def compute_postal_medians(candidates: DataFrame) -> Lookup:
    """The ``postal_median`` price of every postal code that has one."""
    code = ["code_postal"]
    prices = candidates.select("code_postal", PRICE).dropna()
    return Lookup.of(
        compute_exact_quantiles(prices, code, {"postal_median": Quantile(PRICE, 0.5)}),
        code,
    )


def impute_prices(candidates: DataFrame, medians: Lookup) -> DataFrame:
    """Step 2, showing each row's ``postal_median`` and whether it ``was_filled``."""
    return medians.join(candidates, "left").withColumns(
        {
            PRICE: coalesce(PRICE, "postal_median"),
            "was_filled": isnull(PRICE) & isnotnull("postal_median"),
        }
    )


def complete_sales(candidates: DataFrame, medians: Lookup) -> DataFrame:
    """Steps 2 and 3, for a table or a stream. The sales that have a price are never shuffled."""
    if medians.fits_broadcast:
        filled = impute_prices(candidates, medians)
    else:
        priced = candidates.filter(isnotnull(PRICE)).withColumn(
            "was_filled", lit(False)
        )
        filled = stack(
            [priced, impute_prices(candidates.filter(isnull(PRICE)), medians)]
        )
    return (
        filled.drop("postal_median")
        .withColumn("date_mutation", parse_date(col("date_mutation")))
        .dropna(subset=SOURCE_COLUMNS)
        .withColumn(PRICE_M2, try_divide(PRICE, "surface_reelle_bati"))
    )


@dataclass(frozen=True)
class Fence:
    """The bounds of step 4, both inclusive. Without sales the quartiles are None and nothing is inside."""

    q1: float | None
    q3: float | None

    @classmethod
    def around(cls, complete: DataFrame) -> "Fence":
        return cls(
            *compute_column_quantiles(complete, [PRICE_M2], [0.25, 0.75])[PRICE_M2]
        )

    @property
    def quartiles(self) -> tuple[Column, Column]:
        return lit(self.q1).cast("double").alias("q1"), lit(self.q3).cast(
            "double"
        ).alias("q3")

    @property
    def bounds(self) -> tuple[Column, Column]:
        q1, q3 = self.quartiles
        return (q1 - LOWER_IQR_MULTIPLIER * (q3 - q1)).alias("lower_bound"), (
            q3 + UPPER_IQR_MULTIPLIER * (q3 - q1)
        ).alias("upper_bound")

    def holds(self) -> Column:
        return col(PRICE_M2).between(*self.bounds)

    def tally(self) -> list[Column]:
        """Aggregates that count the sales below, above and inside the fence."""
        lower, upper = self.bounds
        return [
            count_if(col(PRICE_M2) < lower).alias("n_below"),
            count_if(col(PRICE_M2) > upper).alias("n_above"),
            count_if(self.holds()).alias("n_kept"),
        ]


@dataclass(frozen=True)
class CleaningRules:
    """The medians and the fence of a register, for cleaning records that are published later."""

    medians: Lookup
    fence: Fence

    def apply(self, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The clean sales among ``records``, which may be a stream."""
        complete = complete_sales(select_candidates(records, keep), self.medians)
        return complete.filter(self.fence.holds()).select(*keep, *CLEAN_COLUMNS)


class CleaningPipeline:
    """The cleaning of one register. Each step runs when it is first asked for, and only once.

    The complete sales are written to a scratch table. A caller that will ``read_once`` does better without it:
    then only their prices are written, and the register is scanned one more time.
    """

    def __init__(self, register: DataFrame, read_once: bool = False):
        self.register = register
        self._read_once = read_once
        self.candidates = select_candidates(register)

    @cached_property
    def medians(self) -> Lookup:
        return compute_postal_medians(self.candidates)

    @cached_property
    def complete(self) -> DataFrame:
        complete = complete_sales(self.candidates, self.medians).select(
            *CLEAN_COLUMNS, "was_filled"
        )
        return complete if self._read_once else materialize(complete)

    @cached_property
    def prices(self) -> DataFrame:
        """The prices per square metre of ``complete``, cheap to read many times."""
        prices = self.complete.select(PRICE_M2)
        return materialize(prices) if self._read_once else prices

    @cached_property
    def fence(self) -> Fence:
        return Fence.around(self.prices)

    @property
    def sales(self) -> DataFrame:
        return self.complete.filter(self.fence.holds()).select(*CLEAN_COLUMNS)

    def outliers(self) -> DataFrame:
        """The complete sales outside the fence, with the ``side`` and the ``bound`` that they cross."""
        lower, upper = self.fence.bounds
        low = col(PRICE_M2) < lower
        return self.complete.filter(~self.fence.holds()).select(
            *CLEAN_COLUMNS,
            when(low, "low").otherwise("high").alias("side"),
            when(low, lower).otherwise(upper).alias("bound"),
            "was_filled",
        )

    def rules(self) -> CleaningRules:
        return CleaningRules(self.medians, self.fence)

    def funnel(self) -> DataFrame:
        """Per postal code, null included: the rows that are left after each rule, and the prices filled."""
        counts = [count("*").alias("n_raw")]
        passed = lit(True)
        for name, rule in build_candidate_filters().items():
            passed &= rule
            counts.append(count_if(passed).alias(f"n_{name}"))
        early = self.register.groupBy("code_postal").agg(
            *counts,
            count_if(passed & nan_to_null(PRICE).isNull()).alias("n_price_filled"),
        )
        late = self.complete.groupBy("code_postal").agg(
            count("*").alias("n_complete"),
            count_if(self.fence.holds()).alias("n_clean"),
        )
        return (
            early.join(self.medians.table, "code_postal", "left")
            .withColumn(
                "n_price_filled", expr("nvl2(postal_median, n_price_filled, 0)")
            )
            .drop("postal_median")
            .join(late, "code_postal", "left")
            .fillna(0, ["n_complete", "n_clean"])
        )


def select_city_stations(stations: DataFrame, prefix: str = CITY_PREFIX) -> DataFrame:
    """The station rows whose town starts with ``prefix``, with a postal code in place of the town."""
    return stations.filter(col("commune_nom").startswith(prefix)).select(
        "libelle_line",
        "libelle_station",
        insee_to_postal(col("commune_code_insee")).alias("code_postal"),
        "longitude",
        "latitude",
    )
