"""Queries that ingest CSV files and apply corrections to the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmarket.operators.reshape import stack
from flatmarket.plans.corrections import MonthlyMeansTable, RegisterTable
from flatmarket.plans.ingestion import (
    SaleFileArchive,
    summarize_files,
    parse_sale_lines,
    parse_station_lines,
    write_parsed_tables,
)
from flatmarket.plans.loading import load_and_clean, postal_overview
from flatmarket.plans.stages import StagedPipeline
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import resolve_output_folder


@query
def ingest_yearly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the yearly sale files into a single table and quarantine malformed lines."""
    parsed = parse_sale_lines(Inputs(spark, data_dir).sale_lines())
    return write_parsed_tables(
        parsed, resolve_output_folder(spark, output_dir), "raw_sales"
    )


@query
def ingest_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the station files into a single table and quarantine malformed lines."""
    parsed = parse_station_lines(Inputs(spark, data_dir).station_lines())
    return write_parsed_tables(
        parsed, resolve_output_folder(spark, output_dir), "raw_stations"
    )


@query
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its rejection reason, so the source files can be fixed."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "mutations": parse_sale_lines(inputs.sale_lines()),
        "stations": parse_station_lines(inputs.station_lines()),
    }
    return stack(
        parsed.rejected.select(lit(name).alias("source"), "*")
        for name, parsed in sources.items()
    )


@query
def load_and_clean_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, profile and clean all files, then summarise the stored clean tables by postal code."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    return postal_overview(
        *load_and_clean(inputs.sale_lines(), inputs.station_lines(), output_folder)
    )


@query
def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages from ingestion to forest evaluation. Reuse ``output_dir`` to resume an interrupted run."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    return StagedPipeline(
        spark, inputs.files_of("mutation"), inputs.files_of("station"), output_folder
    ).run()


@query
def archive_yearly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the sale files to the archive in ``output_dir`` as a single batch and summarise them."""
    lines = Inputs(spark, data_dir).sale_lines()
    archive = SaleFileArchive(
        spark, f"{resolve_output_folder(spark, output_dir)}/sale_files"
    )
    archive.deliver(lines)
    return summarize_files(archive.contents(), lines.select("file_name").distinct())


@query
def merge_feed_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the register table, then upsert the latest published version of each deed from the feed."""
    inputs = Inputs(spark, data_dir)
    register_table = RegisterTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/register"
    )
    register_table.initialize(inputs.register())
    register_table.merge(inputs.table("mutation_feed"))
    return register_table.read()


@query
def refresh_monthly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the monthly means table, refresh it with the feed corrections and return the change per cell."""
    output_folder = resolve_output_folder(spark, output_dir)
    means_table = MonthlyMeansTable(spark, f"{output_folder}/monthly_means")
    means_table.initialize(Inputs(spark, data_dir).register())
    return means_table.refresh(merge_feed_corrections(spark, data_dir, output_folder))
