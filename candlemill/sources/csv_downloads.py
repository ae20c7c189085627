"""Read and parse single-symbol CSV downloads.

Each file has its own header, and malformed lines must be reported with their line numbers. Spark's CSV reader
supports neither, so files are read whole (at most one symbol's history each) and parsed with column expressions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import iso_date
from candlemill.functions.numbers import finite
from candlemill.schema import SOURCE_COLUMN_MAP

_HEADER_COLUMN_MAP = {"date": "date", **SOURCE_COLUMN_MAP}
_NUMERIC_COLUMNS = tuple(SOURCE_COLUMN_MAP.values())
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_MISSING_VALUE_PATTERN = r"(?i)\A(?:null|nan|inf)?\z"

VALUE_COLUMNS = tuple(_HEADER_COLUMN_MAP.values())


def read_landing_folder(
    spark: SparkSession, landing_dir: str, downloads_df: DataFrame
) -> DataFrame:
    """Read each download's ``<file_id>.csv`` into a ``text`` column, which is empty if the file is missing."""
    files_df = spark.read.text(landing_dir, wholetext=True, pathGlobFilter="*.csv")
    file_id = F.substring_index(F.col("_metadata.file_name"), ".", 1).try_cast("bigint")
    contents_df = files_df.select(
        file_id.alias("file_id"), F.col("value").alias("text")
    )
    # Use a shuffle hash join: Spark underestimates string sizes and might broadcast the file contents.
    expected_df = (
        downloads_df.select("file_id", "symbol").distinct().hint("shuffle_hash")
    )
    return expected_df.join(contents_df, "file_id", "left").fillna({"text": ""})


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per data line with ``line_no``, ``line``, ``status`` and, for ``ok`` lines, the parsed values.

    Columns other than ``text`` pass through. A file without data lines produces a single row for its header, with
    status ``empty_file``.
    """
    passthrough_columns = [name for name in files_df.columns if name != "text"]
    lines_df = files_df.withColumn(
        "lines", F.split(F.regexp_replace("text", "\\A\ufeff", ""), "\r?\n")
    )
    with_header_df = lines_df.withColumn(
        "header", F.split(F.trim(F.lower(F.col("lines")[0])), " *, *")
    )
    positions = [
        F.array_position("header", header).cast("int").alias(name)
        for header, name in _HEADER_COLUMN_MAP.items()
    ]
    data_line_count = F.size(F.array_remove(F.slice("lines", 2, F.size("lines")), ""))
    layouts_df = with_header_df.select(
        *passthrough_columns,
        "lines",
        F.size("header").alias("width"),
        F.struct(*positions).alias("at"),
        (data_line_count == 0).alias("is_empty"),
    )
    exploded_df = layouts_df.select(
        "*", F.posexplode("lines").alias("index", "line")
    ).drop("lines")
    line_filter = F.when(F.col("index") == 0, F.col("is_empty")).otherwise(
        F.col("line") != ""
    )
    line_no = (F.col("index") + 1).alias("line_no")
    return _parse_lines(exploded_df.filter(line_filter)).select(
        *passthrough_columns, line_no, "status", *VALUE_COLUMNS, "line"
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line. ``at`` holds each column's 1-based header position, or 0 if it is missing."""
    raw_values = {
        name: F.trim(F.get("cells", F.col(f"at.{name}") - 1)) for name in VALUE_COLUMNS
    }
    numeric_values = {
        name: F.when(
            raw_values[name].rlike(_DECIMAL_PATTERN),
            raw_values[name].try_cast("double"),
        )
        for name in _NUMERIC_COLUMNS
    }
    parsed_df = (
        lines_df.withColumn("cells", F.split("line", ","))
        .withColumns({"date": iso_date(raw_values["date"]), **numeric_values})
        .withColumns({name: finite(name) for name in _NUMERIC_COLUMNS})
    )
    has_invalid_number = F.greatest(
        *(
            F.col(name).isNull() & ~raw_values[name].rlike(_MISSING_VALUE_PATTERN)
            for name in _NUMERIC_COLUMNS
        )
    )
    status = (
        F.when(F.col("is_empty"), "empty_file")
        .when((F.col("at.date") == 0) | (F.col("at.close_price") == 0), "bad_header")
        .when(F.size("cells") != F.col("width"), "bad_width")
        .when(F.col("date").isNull(), "bad_date")
        .when(has_invalid_number, "bad_number")
        .otherwise("ok")
    )
    values = {
        name: F.when(F.col("status") == "ok", F.col(name)) for name in VALUE_COLUMNS
    }
    return parsed_df.withColumn("status", status).withColumns(values)
