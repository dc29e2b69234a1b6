"""Turn topic records into typed reviews, and set the rest aside.

``judge_records`` parses every record once; ``parse_reviews`` keeps the valid
ones and ``malformed_reviews`` the rejects with a reason, so good rows plus
rejects always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.lines import decode_utf8, sentinel_fields, with_rating_fields
from reviewflow.functions.times import review_datetime_text, review_id, review_timestamp

POSITION = ["topic", "partition", "offset"]
REVIEW_FIELDS = ["reviewerID", "asin", "overall", "unixReviewTime"]


def judge_records(records: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse each record's line; adds the review fields, ``raw`` and ``reason``."""
    keep = POSITION if keep is None else keep
    raw = decode_utf8(F.col(value_col)) if _is_binary(records, value_col) else F.col(value_col)
    return with_rating_fields(records.select(*keep, raw.alias("raw")), "raw", keep)


def _is_binary(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "binary"


def parse_reviews(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid records as typed reviews, one row per record (copies included)."""
    keep = POSITION if keep is None else keep
    return judge_records(records, keep=keep).filter(F.col("reason").isNull()).select(*keep, *REVIEW_FIELDS)


def malformed_reviews(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rejected records with their raw line and the first failing test."""
    keep = POSITION if keep is None else keep
    return judge_records(records, keep=keep).filter(F.col("reason").isNotNull()).select(*keep, "raw", "reason")


def parse_reviews_sentinel(records: DataFrame) -> DataFrame:
    """Every record yields a review; an unreadable one yields the placeholder."""
    lines = records.select(*POSITION, decode_utf8(F.col("value")).alias("raw"))
    return sentinel_fields(lines, "raw", POSITION)


def with_review_keys(reviews: DataFrame, zone: str = "UTC", separator: str = "|") -> DataFrame:
    """Add the review id (no separator), a separated id, the formatted time and the instant."""
    return reviews.select(
        *[c for c in reviews.columns],
        review_id(F.col("reviewerID"), F.col("asin")).alias("id"),
        review_id(F.col("reviewerID"), F.col("asin"), separator).alias("id_sep"),
        review_datetime_text(F.col("unixReviewTime"), zone).alias("review_time_text"),
        review_timestamp(F.col("unixReviewTime")).alias("reviewDateTime"),
    )
