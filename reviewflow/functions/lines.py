"""Parsing a rating line ``reviewerID,asin,overall,unixReviewTime``.

The line is split at every comma: quotes mean nothing, empty fields at the end
are dropped and fields after the fourth are ignored. Numeric fields are trimmed
of every character up to U+0020, the way the JVM's ``String.trim`` does.
All of it is plain Spark SQL, so parsing stays vectorised and JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest accepted review time: 9999-12-31 23:59:59 UTC in epoch seconds.
MAX_EPOCH_SECONDS = 253402300799

# A finite decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A base-10 integer.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# What the JVM's Double.parseDouble accepts in decimal form: the words NaN and
# Infinity with an optional sign, and an optional d, D, f or F suffix.
JVM_DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[dDfF]?)\z"

# Rejection reasons, in the order the tests run.
REASONS = ["null_record", "too_few_fields", "empty_key", "bad_rating", "bad_time"]

# Placeholder review the sentinel parser emits for a line it cannot read.
SENTINEL = ("NA", "NA", 0.0, "0000")


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


# Every character up to U+0020, the set the JVM's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def java_trim(text: Column) -> Column:
    """Strip characters up to U+0020 from both ends (a character-set trim, no regex)."""
    return F.trim(text, F.lit(CONTROL_AND_SPACE))


def line_fields(line: Column) -> Column:
    """Split at every comma after dropping the empty fields at the end."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def with_rating_fields(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """Parse the text column ``line`` and judge it, one projection per step.

    Adds ``reviewerID``, ``asin``, ``overall`` (double), ``unixReviewTime``
    (bigint) and ``reason``: NULL for a valid line, else the first failing test
    among ``REASONS``. Splitting and trimming happen once per row; later steps
    only read the columns earlier steps made.
    """
    cols = [*keep, line]
    split = df.select(*cols, line_fields(F.col(line)).alias("_fields"))
    fields = split.select(
        *cols,
        F.size("_fields").alias("_n"),
        F.get(F.col("_fields"), 0).alias("reviewerID"),
        F.get(F.col("_fields"), 1).alias("asin"),
        java_trim(F.get(F.col("_fields"), 2)).alias("_rating"),
        java_trim(F.get(F.col("_fields"), 3)).alias("_time"),
    )
    typed = fields.select(
        *cols,
        "_n",
        "reviewerID",
        "asin",
        F.when(F.col("_rating").rlike(DECIMAL_PATTERN), F.col("_rating").try_cast("double")).alias("overall"),
        F.when(F.col("_time").rlike(INTEGER_PATTERN), F.col("_time").try_cast("bigint")).alias("unixReviewTime"),
    )
    rating = F.col("overall")
    seconds = F.col("unixReviewTime")
    reason = (
        F.when(F.col(line).isNull(), F.lit("null_record"))
        .when(F.col("_n") < 4, F.lit("too_few_fields"))
        .when((F.col("reviewerID") == "") | (F.col("asin") == ""), F.lit("empty_key"))
        .when(rating.isNull() | F.isnan(rating) | (F.abs(rating) == float("inf")), F.lit("bad_rating"))
        .when(seconds.isNull() | (seconds < 0) | (seconds > MAX_EPOCH_SECONDS), F.lit("bad_time"))
    )
    judged = typed.select(*cols, "reviewerID", "asin", "overall", "unixReviewTime", reason.alias("reason"))
    # Emit the judged fields from a generator: a filter on ``reason`` then stays
    # above the parse instead of being pushed below it with the parse inlined
    # into its condition once per use.
    out = ["reviewerID", "asin", "overall", "unixReviewTime", "reason"]
    return judged.select(*cols, F.inline(F.array(F.struct(*out))))


def sentinel_fields(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """Parse ``line`` the way a per-line JVM parser with a placeholder fallback does.

    A line parses when its first comma is not its first character, four fields
    remain and field 3 reads as a JVM double. Then fields 1, 2 and 4 pass through
    untouched. Anything else, a NULL line included, gives the placeholder.
    """
    split = df.select(*keep, F.col(line).alias("_line"), line_fields(F.col(line)).alias("_fields"))
    fields = split.select(
        *keep,
        "_line",
        "_fields",
        java_trim(F.get(F.col("_fields"), 2)).alias("_rating"),
    )
    parses = (
        F.col("_line").isNotNull()
        & (F.instr(F.col("_line"), ",") > 1)
        & (F.size("_fields") >= 4)
        & F.col("_rating").rlike(JVM_DOUBLE_PATTERN)
    )
    number = F.regexp_replace(F.col("_rating"), r"[dDfF]\z", "").try_cast("double")
    reviewer, asin, overall, time = SENTINEL
    flagged = fields.select(*keep, "_fields", number.alias("_number"), F.coalesce(parses, F.lit(False)).alias("_ok"))
    ok = F.col("_ok")
    return flagged.select(
        *keep,
        F.when(ok, F.get(F.col("_fields"), 0)).otherwise(F.lit(reviewer)).alias("reviewerID"),
        F.when(ok, F.get(F.col("_fields"), 1)).otherwise(F.lit(asin)).alias("asin"),
        F.when(ok, F.col("_number")).otherwise(F.lit(overall)).alias("overall"),
        F.when(ok, F.get(F.col("_fields"), 3)).otherwise(F.lit(time)).alias("unixReviewTime"),
    )
