"""Date parsing and month formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lpad, month, substring, when, year

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Malformed or invalid dates become null."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_parts(date_column: str = "date_mutation") -> dict[str, Column]:
    return {"year": year(date_column), "month": month(date_column)}


def month_label(year_column: str = "year", month_column: str = "month") -> Column:
    """Format the year and month as ``yyyy-MM``."""
    return concat_ws("-", lpad(year_column, 4, "0"), lpad(month_column, 2, "0"))


def parse_month_label(label_column: str = "year_month") -> dict[str, Column]:
    """Extract the integer year and month from a ``yyyy-MM`` label."""
    return {
        "year": substring(label_column, 1, 4).cast("int"),
        "month": substring(label_column, 6, 2).cast("int"),
    }
