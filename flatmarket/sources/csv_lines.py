"""Parse CSV files with varying headers and potentially malformed lines.

Spark's CSV reader maps fields by position and cannot report which line it rejected, or why. Instead, files
are loaded as a DataFrame of numbered lines, each line is joined to its file's header, and fields are extracted
with built-in expressions. Lines from a large file are distributed across tasks like any other rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from flatmarket.functions.numeric import is_finite
from flatmarket.operators.joins import Lookup
from flatmarket.schemas import FILE_LINE, Schema, to_ddl
from flatmarket.scratch import materialize
from flatmarket.sources import versions

LINE_KEY = ["file_name", "line_no"]

# A field is quoted only if it starts with a quote. Within it, a doubled quote is an escaped quote.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_FIELD_AFTER_COMMA = rf',({_CLOSED_FIELD}|"{_QUOTED_TEXT})'
_ENDS_IN_OPEN_QUOTE = rf'^(?:{_CLOSED_FIELD},)*+"{_QUOTED_TEXT}\z'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'

_PLAIN_NUMBER = {
    "bigint": r"^-?[0-9]+\z",
    "int": r"^-?[0-9]+\z",
    "double": r"^-?[0-9]+(\.[0-9]+)?\z",
}


def load_lines(spark: SparkSession, location: str) -> DataFrame:
    """Load numbered lines from a CSV file, a folder of CSV files, or an existing ``.parquet`` table of lines."""
    path = versions.current(spark, location)
    if location.endswith(".parquet"):
        return spark.read.schema(to_ddl(FILE_LINE)).parquet(path)
    return read_lines(spark, path)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based) and ``line_text``. File names must be unique.

    Spark splits a large file into blocks. Lines are numbered within each block, then offset by the
    line count of the preceding blocks.
    """
    block_key = ["file_name", "file_block_start"]
    lines = materialize(
        spark.read.text(paths).select(
            *[f"_metadata.{name}" for name in block_key],
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy(*block_key).agg(
        F.max("place").alias("last_place"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = Lookup.of(
        block_stats.select(
            *block_key, (last_line_no - col("last_place")).alias("shift")
        ),
        block_key,
    )
    # Spark returns URI-encoded file names. Escape plus signs so url_decode does not turn them into spaces.
    name = "url_decode(replace(file_name, '+', '%2B')) AS file_name"
    return offsets.join(lines).selectExpr(name, "place + shift AS line_no", "line_text")


@dataclass(frozen=True)
class ParsedLines:
    """All non-empty, non-header lines, each with its typed values or rejection reason."""

    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.lines.filter("reason IS NULL").drop("reason", "line_text")

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter("reason IS NOT NULL").select(
            *LINE_KEY, "reason", "line_text"
        )

    def materialized(self) -> "ParsedLines":
        """Materialize the result so that reading both accepted and rejected rows parses only once."""
        return ParsedLines(materialize(self.lines))


def parse_lines(
    lines: DataFrame, schema: Schema, headers: Mapping[str, str] | None = None
) -> ParsedLines:
    """Parse each line into the columns of ``schema``, matching by name against its file's header row.

    ``headers`` maps column names to header names where they differ. Spaces are trimmed from header names
    but never from values. Missing columns and empty fields are null. The rejection reason is the first match among
    ``no_header``, ``open_quote``, ``field_count`` and ``bad_number``.
    """
    header_names = transform(_split_fields(col("line_text")), lambda field: trim(field))
    field_indices = transform(
        lit([(headers or {}).get(column, column) for column in schema]),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    header_layouts = (
        lines.filter("line_no = 1")
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name", size("names").alias("n_fields"), field_indices.alias("places")
        )
    )

    raw_df = (
        Lookup.of(header_layouts, ["file_name"])
        .join(lines.filter("line_no != 1 AND line_text != ''"), "left")
        .withColumn("fields", _split_fields(col("line_text")))
        .withColumns(
            {name: expr(f"get(fields, places[{i}])") for i, name in enumerate(schema)}
        )
    )
    typed_df = raw_df.withColumns(
        {
            f"typed_{name}": _try_cast_field(col(name), data_type)
            for name, data_type in schema.items()
        }
    )
    cast_failed = " OR ".join(
        f"(`{name}` != '' AND `typed_{name}` IS NULL)" for name in schema
    )
    reason = (
        when(col("n_fields").isNull(), "no_header")
        .when(
            col("line_text").contains('"')
            & col("line_text").rlike(_ENDS_IN_OPEN_QUOTE),
            "open_quote",
        )
        .when(size("fields") != col("n_fields"), "field_count")
        .when(expr(cast_failed), "bad_number")
    )
    record = struct(
        reason.alias("reason"), *[col(f"typed_{name}").alias(name) for name in schema]
    )
    # The generator blocks predicate pushdown. Without it, filtering on reason would split each line once per field.
    parsed_df = typed_df.select(*LINE_KEY, "line_text", inline(array(record)))
    return ParsedLines(
        parsed_df.withColumn("line_text", expr("nvl2(reason, line_text, NULL)"))
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and skip the field regex."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)


def _try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid for that type."""
    if data_type == "string":
        return when(text != "", text)
    number = text.try_cast(data_type)
    return when(
        text.rlike(_PLAIN_NUMBER[data_type]) & is_finite(number.cast("double")), number
    )
