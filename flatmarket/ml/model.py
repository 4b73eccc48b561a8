"""Common representation of fitted and loaded models: a feature list and a DataFrame of tree nodes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from flatmarket.functions.numeric import double_array_sql, double_sql

LEAF = "leaf"
INNER = "node"


@dataclass(frozen=True)
class TrainingColumns:
    """Column roles in a training table. ``identity`` is the row key; ``categories`` lists the categorical inputs."""

    inputs: Sequence[str]
    target: str
    identity: Sequence[str]
    categories: Sequence[str] = ()


@dataclass(frozen=True)
class Feature:
    """Preprocessing parameters for one input column.

    Categorical values are mapped through ``encoding``. Missing or unknown values are imputed with ``fill``. The
    result is standardized as ``(value - center) / scale``, where a scale of 0 is treated as 1.
    """

    name: str
    fill: float | None = None
    center: float = 0.0
    scale: float = 1.0
    encoding: Mapping[float, float] = field(default_factory=dict)

    def value_sql(self) -> str:
        """Return the SQL expression for the column's numeric value, before imputation and scaling."""
        if not self.encoding:
            return f"double(`{self.name}`)"
        pairs = ", ".join(
            double_sql(number) for pair in self.encoding.items() for number in pair
        )
        return f"try_element_at(map({pairs}), double(`{self.name}`))"


def input_array(
    df: DataFrame,
    features: Sequence[Feature],
    allowed_columns: Sequence[str] | None = None,
) -> Column:
    """Build an array column of preprocessed feature values.

    A feature is treated as missing if its column is absent, non-numeric or excluded by ``allowed_columns``.
    """
    numeric_columns = {
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    }
    usable_columns = (
        numeric_columns
        if allowed_columns is None
        else numeric_columns.intersection(allowed_columns)
    )
    values = ", ".join(
        feature.value_sql() if feature.name in usable_columns else "NULL"
        for feature in features
    )
    fills = double_array_sql(feature.fill for feature in features)
    centers = double_array_sql(feature.center for feature in features)
    scales = double_array_sql(feature.scale or 1.0 for feature in features)
    scaled_sql = (
        f"(coalesce(nanvl(value, NULL), {fills}[no]) - {centers}[no]) / {scales}[no]"
    )
    return expr(
        f"transform(CAST(array({values}) AS array<double>), (value, no) -> {scaled_sql})"
    )


@dataclass(frozen=True, eq=False)
class Model:
    """A tree ensemble that predicts ``base_value`` plus the ``sum`` or ``mean`` of its trees' predictions.

    ``nodes`` has the columns of ``schemas.SAVED_NODE`` except the model key. Newly fitted models also include each
    split's ``gain``. Nodes are kept in a DataFrame because forest size scales with the training data.
    """

    features: Sequence[Feature]
    nodes: DataFrame
    n_nodes: int
    combine_rule: str = "mean"
    base_value: float = 0.0

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]
