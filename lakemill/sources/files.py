"""Generic file and table I/O: pick a reader or writer by format name.

``read_file`` / ``write_file`` accept the formats Spark ships with (CSV, JSON lines,
XML, Parquet, ORC, text) and reject anything else up front, so a typo fails before
any job runs.  Reads always take a declared schema where the format needs one, so
no inference pass is spent on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ends a row or record whose text may hold line breaks.  Such files can still be split among tasks.
RECORD_END = "\x1e"
# Text marking NULL in CSV files, so NULL and empty text stay apart after a round trip.
CSV_NULL = "␀"
FORMATS = ("csv", "json", "xml", "parquet", "orc", "text")
SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def _check_format(fmt: str) -> str:
    f = fmt.lower()
    if f not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return f


def read_file(
    spark: SparkSession, fmt: str, path: str | list[str], schema=None, **options
) -> DataFrame:
    """Read ``path`` (a file, folder, glob or list) in format ``fmt``."""
    reader = spark.read.format(_check_format(fmt)).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_file(df: DataFrame, fmt: str, path: str, mode: str = "error", partition_by=None, **options) -> None:
    """Write ``df`` to ``path`` in format ``fmt``; ``mode`` is a Spark save mode.

    The default mode fails when the folder exists, like Spark's own default.
    """
    if mode.lower() not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}")
    writer = df.write.format(_check_format(fmt)).mode(mode).options(**{k: str(v) for k, v in options.items()})
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_schema(spark: SparkSession, schema: str, location_root: str, catalog: str = "spark_catalog") -> None:
    """Create ``catalog.schema`` under ``location_root`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog}.{schema} LOCATION '{location_root}/{schema}.db'")


def save_table(
    df: DataFrame, table: str, schema: str, location_root: str, catalog: str = "spark_catalog"
) -> DataFrame:
    """Create or replace ``catalog.schema.table`` as a Parquet table and return it.

    The schema is created under ``location_root`` if missing; the table always lands in
    ``<location_root>/<schema>.db/<table>``, so a rerun replaces it instead of appending.
    """
    spark = df.sparkSession
    ensure_schema(spark, schema, location_root, catalog)
    name = f"{catalog}.{schema}.{table}"
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", f"{location_root}/{schema}.db/{table}")
        .saveAsTable(name)
    )
    return spark.table(name)


def read_csv_positional(spark: SparkSession, path, names: list[str], **options) -> DataFrame:
    """A headerless CSV read as text and renamed by position (``_c0``... -> ``names``)."""
    return spark.read.options(**{k: str(v) for k, v in options.items()}).csv(path).toDF(*names)


def read_csv_permissive(spark: SparkSession, path, schema: str, corrupt_column: str = "error_rec", **options):
    """A typed CSV read that keeps bad rows: their fields go NULL and the raw line lands in
    ``corrupt_column`` (which is added to the declared schema).

    Spark decides corruption per selected column, so select all columns, or store the result,
    before splitting it into good and bad rows; ``lakemill.sources.landed`` decides on every line.
    """
    full = f"{schema}, {corrupt_column} string"
    return read_file(spark, "csv", path, schema=full, mode="PERMISSIVE",
                     columnNameOfCorruptRecord=corrupt_column, **options)


def write_csv_exact(df: DataFrame, path: str, quote: str = '"', escape: str = '"', sep: str = ",") -> None:
    """CSV with a header from which ``read_csv_exact`` gets every text back, whatever it holds."""
    write_file(df, "csv", path, header=True, quoteAll=True, quote=quote, escape=escape, sep=sep, emptyValue="", nullValue=CSV_NULL,
               lineSep=RECORD_END, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_exact(spark: SparkSession, path: str, schema=None, quote: str = '"', escape: str = '"', sep: str = ",", **options) -> DataFrame:
    """The rows that ``write_csv_exact`` stored; without a ``schema`` all columns are text."""
    return read_file(spark, "csv", path, schema=schema, header=True, quote=quote, escape=escape, sep=sep, nullValue=CSV_NULL,
                     lineSep=RECORD_END, **options)


def write_json_loose(df: DataFrame, path: str) -> None:
    """Records over several lines, with bare field names, text in single quotes and ``RECORD_END`` between them.

    A NULL text is left out, any other NULL is written as null.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "string":
            quoted = F.replace(F.to_json(F.struct(c.alias("v"))), F.lit("'"), F.lit("\\'"))  # {"v":"..."} with all escapes
            value = F.concat(F.lit("'"), quoted.substr(F.lit(7), F.length(quoted) - 8), F.lit("'"))
            fields.append(F.when(c.isNotNull(), F.concat(F.lit(f"  {f.name}: "), value)))
        else:
            fields.append(F.concat(F.lit(f"  {f.name}: "), F.coalesce(c.cast("string"), F.lit("null"))))
    record = F.concat(F.lit("{\n"), F.concat_ws(",\n", *fields), F.lit("\n}"))
    df.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def read_json_loose(spark: SparkSession, path: str, schema) -> DataFrame:
    """Records written like those of ``write_json_loose``, in a declared schema."""
    return read_file(spark, "json", path, schema=schema, lineSep=RECORD_END, allowUnquotedFieldNames=True,
                     allowSingleQuotes=True, allowBackslashEscapingAnyCharacter=True)


def read_json_lenient(spark: SparkSession, path, schema=None, date_format: str | None = None, **options):
    """Whole-file (multi-line) JSON with unquoted field names and single quotes allowed."""
    opts = {"multiLine": True, "allowUnquotedFieldNames": True, "allowSingleQuotes": True, **options}
    if date_format:
        opts["dateFormat"] = date_format
    return read_file(spark, "json", path, schema=schema, **opts)
