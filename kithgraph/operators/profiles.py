"""Operators for profiles: one (user_id, user_name, dob_text) row per user, with the birth date as raw text."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import age_on, parse_birth_date, date_or_today
from kithgraph.functions.evaluation import evaluate_once


def get_latest_profiles(
    records: DataFrame, order_by: Column | str = "record_id"
) -> DataFrame:
    """Return each user's latest record by `order_by`. Nulls are not filled from older records."""
    latest = F.max_by(F.struct("user_name", "dob_text"), order_by).alias("latest")
    return (
        records.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(latest)
        .select("user_id", "latest.*")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each user's latest profile with its record_id and the user's save_count. Supports streaming."""
    latest = F.max(F.struct("record_id", "user_name", "dob_text")).alias("latest")
    latest_by_user = (
        records.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(latest, F.count("*").alias("save_count"))
    )
    return latest_by_user.select("user_id", "latest.*", "save_count")


def parse_birth_dates(profiles: DataFrame) -> DataFrame:
    """Add `dob` by parsing dob_text as M/d/yyyy. Invalid dates become null."""
    return profiles.withColumn(
        "dob", evaluate_once(parse_birth_date(F.col("dob_text")))
    )


def add_ages(profiles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add `dob` and `age` in whole years on `as_of` (default: today). Both are null if unknown."""
    return parse_birth_dates(profiles).withColumn(
        "age", age_on(F.col("dob"), date_or_today(as_of))
    )


def compute_user_ages(profiles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return (user_id, age) for users whose age is known."""
    return add_ages(profiles, as_of).filter("dob IS NOT NULL").select("user_id", "age")


def assign_age_bands(ages: DataFrame) -> DataFrame:
    """Return (user_id, age, band), flooring age to a multiple of ten for `band`. Negative ages are dropped."""
    return ages.filter("age >= 0").selectExpr(
        "user_id", "age", "age - age % 10 AS band"
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return (user_id, is_fake) with each account's latest non-null moderation verdict."""
    decided_reviews = reviews.filter("user_id IS NOT NULL AND is_fake IS NOT NULL")
    return decided_reviews.groupBy("user_id").agg(
        F.max_by("is_fake", "review_id").alias("is_fake")
    )
