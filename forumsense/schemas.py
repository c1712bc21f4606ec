"""Declared schemas of the input tables and of the stored reports."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

COMMENTS = StructType([
    StructField("id", StringType()),
    StructField("link_id", StringType()),
    StructField("parent_id", StringType()),
    StructField("author", StringType()),
    StructField("created_utc", LongType()),
    StructField("body", StringType()),
    StructField("author_flair_text", StringType()),
    StructField("score", LongType()),
    StructField("controversiality", IntegerType()),
    StructField("gilded", IntegerType()),
    StructField("edited", LongType()),
    StructField("retrieved_on", LongType()),
])

SUBMISSIONS = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("score", LongType()),
    StructField("created_utc", LongType()),
    StructField("author", StringType()),
    StructField("num_comments", LongType()),
    StructField("domain", StringType()),
    StructField("over_18", BooleanType()),
])

# Hand labels come from a CSV file with a header, so both columns are strings.
HAND_LABELS = StructType([
    StructField("Input_id", StringType()),
    StructField("labeldjt", StringType()),
])

REGIONS = StructType([StructField("value", StringType())])

COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]
SUBMISSION_COLUMNS = [f.name for f in SUBMISSIONS.fields]

# Stored report layouts, used to re-read a report CSV with proper types.
DAILY_REPORT = StructType([
    StructField("date", DateType()),
    StructField("Positive", DoubleType()),
    StructField("Negative", DoubleType()),
])
STATE_REPORT = StructType([
    StructField("state", StringType()),
    StructField("Positive", DoubleType()),
    StructField("Negative", DoubleType()),
])
SUBMISSION_SCORE_REPORT = StructType([
    StructField("submission_score", LongType()),
    StructField("Positive", DoubleType()),
    StructField("Negative", DoubleType()),
])
COMMENT_SCORE_REPORT = StructType([
    StructField("comment_score", LongType()),
    StructField("Positive", DoubleType()),
    StructField("Negative", DoubleType()),
])
OVERALL_REPORT = StructType([
    StructField("Total Rows", LongType()),
    StructField("Percentage of Positive Comments", DoubleType()),
    StructField("Percentage of Negative Comments", DoubleType()),
])
TITLE_REPORT = StructType([
    StructField("title", StringType()),
    StructField("Percentage", DoubleType()),
])

# The 50 US states and the District of Columbia, the regions of the state report.
US_REGIONS = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "District of Columbia", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois",
    "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts",
    "Michigan", "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada",
    "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota",
    "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina",
    "South Dakota", "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington",
    "West Virginia", "Wisconsin", "Wyoming",
)
