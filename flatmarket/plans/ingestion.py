"""Parse CSV lines into typed tables and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from flatmarket import schemas
from flatmarket.sources.csv_lines import ParsedLines, parse_lines
from flatmarket.sources.incremental import KeyedTable
from flatmarket.sources.tables import write_table_version

# Maps column names to the headers used in the published station files.
STATION_HEADERS = {
    "id_line": "ID Line",
    "libelle_line": "Libelle Line",
    "libelle_station": "Libelle station",
    "commune_nom": "Commune nom",
    "commune_code_insee": "Commune code Insee",
    "longitude": "Longitude",
    "latitude": "Latitude",
}


def parse_sale_lines(lines: DataFrame) -> ParsedLines:
    return parse_lines(lines, schemas.SALE)


def parse_station_lines(lines: DataFrame) -> ParsedLines:
    return parse_lines(lines, schemas.STATION, STATION_HEADERS)


def write_parsed_tables(parsed: ParsedLines, folder: str, table_name: str) -> DataFrame:
    """Write accepted rows to ``table_name`` and rejects to ``<table_name>_quarantine``. Return the accepted rows."""
    parsed = parsed.materialized()
    write_table_version(parsed.rejected, folder, f"{table_name}_quarantine")
    return write_table_version(parsed.accepted, folder, table_name)


class SaleFileArchive:
    """Parsed lines from all ingested sale files, upserted by file name.

    Each batch contains complete files and replaces any existing rows for them. Accepted rows and
    quarantined lines are stored in a single write, so they stay consistent if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {**schemas.FILE_LINE, "reason": "string", **schemas.SALE}
        self._table = KeyedTable(spark, path, ["file_name"], schema)

    def deliver(self, lines: DataFrame) -> None:
        self._table.upsert(
            parse_sale_lines(lines).lines, clear=lines.select("file_name").distinct()
        )

    def contents(self) -> ParsedLines:
        return ParsedLines(self._table.read())


def summarize_files(parsed: ParsedLines, file_names: DataFrame) -> DataFrame:
    """Return loaded, rejected and deed counts and the total value per file. ``file_names`` must be distinct."""
    is_accepted = col("reason").isNull()
    file_stats = parsed.lines.groupBy("file_name").agg(
        count_if(is_accepted).alias("n_loaded"),
        count("reason").alias("n_rejected"),
        count_distinct(when(is_accepted, col("id_mutation"))).alias("n_deeds"),
        F.sum(when(is_accepted, col("valeur_fonciere"))).alias("total_value"),
    )
    return file_names.join(file_stats, "file_name", "left").fillna(
        0, ["n_loaded", "n_rejected", "n_deeds"]
    )
