"""Fixed schemas of the inputs and outputs.

Reading with an explicit schema skips Spark's inference pass, which at scale is
a full extra scan of the input.
"""

from pyspark.sql import types as T

# A record of the ratings topic in the layout of Spark's Kafka source.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One line of a landed rating file.
FILE_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

# The four fields of a rating line, typed.
RATING_CSV = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

RELATED = T.StructType(
    [
        T.StructField("also_bought", T.ArrayType(T.StringType())),
        T.StructField("also_viewed", T.ArrayType(T.StringType())),
        T.StructField("bought_together", T.ArrayType(T.StringType())),
    ]
)

# A catalog record with every attribute the job knows.
CATALOG_RECORD = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("related", RELATED),
        T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
    ]
)

# Catalog attributes copied onto each review.
CATALOG_ATTRIBUTES = ["price", "description", "imUrl", "title"]

# Columns of the current review table, in table order.
CURRENT_COLUMNS = [
    "id",
    "asin",
    "reviewerID",
    "reviewDateTime",
    "overall",
    "price",
    "description",
    "imUrl",
    "title",
]

CURRENT_REVIEW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewDateTime", T.TimestampType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# Consumer offset commits, one row per group, partition and batch.
OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
