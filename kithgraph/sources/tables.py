"""Parquet tables for the social graph. Each is a file or folder named `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.sources import files

_LINES_SCHEMA = "source_file string, line_no bigint, line_text string"

SCHEMAS = {
    "adjacency_lines": _LINES_SCHEMA,
    "profile_lines": _LINES_SCHEMA,
    "friend_links": "user_id bigint, friend_id bigint",
    "profile_records": "record_id bigint, user_id bigint, user_name string, dob_text string",
    "pair_requests": "request_id bigint, user_id bigint, other_id bigint, requested_at timestamp",
    "link_changes": (
        "change_id bigint, user_id bigint, friend_id bigint, change_kind string,"
        " changed_at timestamp, received_at timestamp"
    ),
    "list_uploads": "upload_id bigint, user_id bigint, friends array<bigint>, uploaded_at timestamp",
    "account_reviews": "review_id bigint, user_id bigint, is_fake boolean",
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    path = f"{data_dir}/{name}.parquet"
    if not files.is_folder(spark, path):
        # The streaming file source only accepts folders and globs, so match the single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    files.require_absent(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
