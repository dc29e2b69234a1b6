"""The movie catalog file: one record per line.

Most lines use single-quoted literal syntax, the rest are JSON. Both parse with
Spark's JSON reader once single quotes are allowed. Only JSON escapes are
accepted, so a ``\\x`` escape, a cut-short record or anything that is not one
whole object is a corrupt line. Blank lines are neither records nor corrupt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.operators.numbering import with_row_index
from reviewflow.schemas import CATALOG_RECORD

CORRUPT = "_corrupt_record"

_FILE_SCHEMA = T.StructType(CATALOG_RECORD.fields + [T.StructField(CORRUPT, T.StringType())])

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


# Marks the end of a parsed line; no catalog attribute has this name.
_END = "_end_of_line"


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_no, line`` rows with the full catalog schema.

    The line is parsed as the first element of a JSON array that ends with a
    marker object: a line holding one whole object gives exactly two elements,
    the second being the marker. A cut-short record, text after the object, a
    bracket of its own or a bad escape makes the array unreadable or ends it
    before the marker. Returns ``line_no, line, record, corrupt``;
    blank lines are dropped.
    """
    text = F.col("line")
    nonblank = lines.filter(F.regexp_replace(text, r"[\x00-\x20]", "") != "")
    marked = T.StructType(CATALOG_RECORD.fields + [T.StructField(_END, T.BooleanType())])
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(wrapped, T.ArrayType(marked), JSON_OPTIONS | {"allowNonNumericNumbers": "false"})
    first, second = F.get(F.col("records"), 0), F.get(F.col("records"), 1)
    whole = (F.size("records") == 2) & first.isNotNull() & first[_END].isNull() & F.coalesce(second[_END], F.lit(False))
    return nonblank.select("line_no", "line", parsed.alias("records")).select(
        "line_no",
        "line",
        first.dropFields(_END).alias("record"),
        (~F.coalesce(whole, F.lit(False))).alias("corrupt"),
    )


def metadata_records(lines: DataFrame) -> DataFrame:
    """Every accepted catalog record with its full nested schema."""
    fields = [f.name for f in CATALOG_RECORD.fields]
    return (
        parse_catalog_lines(lines)
        .filter(~F.col("corrupt"))
        .select("line_no", *[F.col(f"record.{name}").alias(name) for name in fields])
    )


def corrupt_metadata_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines that are not one well-formed record, with their raw text."""
    return parse_catalog_lines(lines).filter(F.col("corrupt")).select("line_no", "line")


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file (plain or gzip) with the explicit schema, one record per line.

    Line-per-record layout: a multi-line reader would keep only the first record.
    """
    return (
        spark.read.schema(_FILE_SCHEMA)
        .options(**JSON_OPTIONS)
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file, plain or compressed, as 1-based numbered lines.

    Only a line feed ends a line; a carriage return is part of it. File splits are read in file order, so a global row index over the read
    gives each line its position in the file.
    """
    numbered = with_row_index(spark.read.text(path, lineSep="\n"), "_ix")
    return numbered.select((F.col("_ix") + 1).alias("line_no"), F.col("value").alias("line"))
