"""User-configurable report options: row filters, export columns and sort order."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from flatmarket.functions.errors import ACTUAL, PREDICTED
from flatmarket.operators.ranking import with_row_number
from flatmarket.operators.reshape import create_small_df
from flatmarket.plans.cells import MONTH_KEY
from flatmarket.plans.error_tables import round_double_columns
from flatmarket.sources.exports import write_csv

DEFAULT_CODE_COUNT = 5
DEFAULT_MAX_PCT_ERROR = 100.0

DEFAULT_EXPORT_COLUMNS = (
    *MONTH_KEY,
    "surface_reelle_bati",
    "nombre_pieces_principales",
    ACTUAL,
    PREDICTED,
    "abs_error",
    "abs_pct_error",
)
EXPORT_COLUMNS = (
    *DEFAULT_EXPORT_COLUMNS,
    "latitude",
    "longitude",
    "nearest_metro_dist_km",
    "dist_center",
    "error",
    "pct_error",
)
SORT_COLUMNS = ("abs_error", "abs_pct_error", ACTUAL, PREDICTED, "year_month")


@dataclass(frozen=True)
class ResultFilter:
    """Filters for scored rows. A filter set to None is disabled."""

    postal_codes: Sequence[int] | None = None
    years: Sequence[int] | None = None
    max_pct_error: float | None = None

    @classmethod
    def defaults_for(cls, scored_df: DataFrame) -> "ResultFilter":
        """Return the default filters: the five lowest postal codes, all their years, and errors up to 100 percent."""
        lowest_codes_df = (
            scored_df.select("code_postal")
            .distinct()
            .orderBy("code_postal")
            .limit(DEFAULT_CODE_COUNT)
        )
        postal_codes = [row.code_postal for row in lowest_codes_df.collect()]
        years = sorted(
            row.year
            for row in cls(postal_codes)
            .apply(scored_df)
            .select("year")
            .distinct()
            .collect()
        )
        return cls(postal_codes, years, DEFAULT_MAX_PCT_ERROR)

    def apply(self, scored_df: DataFrame) -> DataFrame:
        if self.postal_codes is not None:
            scored_df = scored_df.filter(
                col("code_postal").isin(list(self.postal_codes))
            )
        if self.years is not None:
            scored_df = scored_df.filter(col("year").isin(list(self.years)))
        if self.max_pct_error is not None:
            scored_df = scored_df.filter(col("abs_pct_error") <= self.max_pct_error)
        return scored_df


def get_filter_options(scored_df: DataFrame) -> DataFrame:
    """Return the sorted postal code options and the years available for the default postal codes."""
    schema = {
        "filter_name": "string",
        "option_value": "bigint",
        "option_no": "bigint",
        "is_default": "boolean",
    }
    postal_options = with_row_number(
        scored_df.select("code_postal").distinct(), ["code_postal"], "option_no"
    ).selectExpr(
        "'code_postal'",
        "code_postal",
        "option_no",
        f"option_no <= {DEFAULT_CODE_COUNT}",
    )
    year_options = [
        ("year", year, option_no, True)
        for option_no, year in enumerate(
            ResultFilter.defaults_for(scored_df).years, start=1
        )
    ]
    return postal_options.toDF(*schema).union(
        create_small_df(scored_df.sparkSession, year_options, schema)
    )


@dataclass(frozen=True)
class ExportLayout:
    """Column selection and sort order for a prediction export."""

    columns: Sequence[str] = DEFAULT_EXPORT_COLUMNS
    sort_by: str = "abs_error"
    descending: bool = True

    def __post_init__(self) -> None:
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise ValueError("Choose at least one column, and each only once")
        unknown_columns = [name for name in self.columns if name not in EXPORT_COLUMNS]
        if unknown_columns:
            raise ValueError(
                f"Cannot export {', '.join(unknown_columns)}; choose from {', '.join(EXPORT_COLUMNS)}"
            )
        if self.sort_by not in SORT_COLUMNS or self.sort_by not in self.columns:
            raise ValueError(
                f"Cannot sort by {self.sort_by}; take a chosen column among {', '.join(SORT_COLUMNS)}"
            )

    def arrange(self, scored_df: DataFrame) -> DataFrame:
        """Round the export columns, then sort with nulls last, breaking ties by postal code and month."""
        sort_expr = (desc_nulls_last if self.descending else asc_nulls_last)(
            self.sort_by
        )
        required_columns = dict.fromkeys([*self.columns, *MONTH_KEY])
        return (
            round_double_columns(scored_df.select(*required_columns))
            .orderBy(sort_expr, *MONTH_KEY)
            .select(*self.columns)
        )


def export_predictions(
    scored_df: DataFrame,
    model_key: str,
    folder: str,
    layout: ExportLayout = ExportLayout(),
) -> str:
    """Write one model's scored rows as CSV to ``<model_key>_predictions`` and return the path."""
    # The key comes from table data, so URL-encode it to prevent path traversal.
    path = f"{folder}/{quote(model_key, safe='')}_predictions"
    write_csv(layout.arrange(scored_df.filter(col("model_key") == model_key)), path)
    return path
