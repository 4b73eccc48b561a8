"""Exploratory queries: exact column profiles, missing value counts and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmarket import schemas
from flatmarket.operators.profiling import count_missing_values, profile
from flatmarket.operators.ranking import get_top_k_per_group
from flatmarket.operators.reshape import stack
from flatmarket.operators.sampling import SEED, sample_rows
from flatmarket.plans.cleaning import impute_prices
from flatmarket.plans.ingestion import parse_sale_lines
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query


@query
def profile_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw register."""
    return profile(Inputs(spark, data_dir).register())


@query
def profile_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the clean sales."""
    return profile(Inputs(spark, data_dir).sales())


@query
def profile_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw station table."""
    return profile(Inputs(spark, data_dir).table("metro_stations"))


@query
def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw register and in the apartment sales after price imputation."""
    pipeline = Inputs(spark, data_dir).cleaning
    stages = {
        "raw": pipeline.register,
        "filled": impute_prices(pipeline.candidates, pipeline.medians).select(
            *schemas.SALE
        ),
    }
    return stack(
        count_missing_values(df).select(lit(name).alias("stage"), "*")
        for name, df in stages.items()
    )


@query
def preview_yearly_files(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` valid rows of each sale file, to check that its header was parsed correctly."""
    accepted = parse_sale_lines(Inputs(spark, data_dir).sale_lines()).accepted
    return get_top_k_per_group(accepted, ["file_name"], ["line_no"], n, "row_no")


@query
def sample_transactions(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the clean sales."""
    return sample_rows(Inputs(spark, data_dir).cleaning.sales, n, seed)


@query
def sample_stations(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the city's station rows."""
    return sample_rows(Inputs(spark, data_dir).stations(), n, seed)
