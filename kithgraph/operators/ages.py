"""Reports on the ages, names and birthdays of each user's listed friends.

`links` are cleaned links, `ages` is the output of `compute_user_ages`, and `profiles` has one row
per user.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import birthday_in_year, date_or_today
from kithgraph.functions.evaluation import evaluate_once
from kithgraph.operators.links import LINK_KEYS, PAIR_KEYS
from kithgraph.operators.profiles import assign_age_bands, parse_birth_dates, add_ages
from kithgraph.plans.ordered import get_top_n
from kithgraph.plans.scratch import materialize, share
from kithgraph.plans.skew import skew_join, join_endpoints

QUANTILES = {"age_p10": 0.1, "age_p50": 0.5, "age_p90": 0.9}


def _join_on_friend_id(df: DataFrame, users: DataFrame, how: str) -> DataFrame:
    return skew_join(
        df, users.withColumnRenamed("user_id", "friend_id"), ["friend_id"], how
    )


def _with_friend_name(df: DataFrame, profiles: DataFrame) -> DataFrame:
    return _join_on_friend_id(
        df, profiles.selectExpr("user_id", "user_name AS friend_name"), "left"
    )


def add_friend_ages(links: DataFrame, ages: DataFrame) -> DataFrame:
    """Add the friend's `age` to each row by friend_id, or null if it is unknown."""
    return _join_on_friend_id(links, ages, "left").select(*links.columns, "age")


def add_friend_details(
    links: DataFrame, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add has_profile and the friend's friend_name, dob_text and age to each link."""
    details = add_ages(profiles, as_of).selectExpr(
        "user_id", "true AS found", "user_name", "dob_text", "age"
    )
    return _join_on_friend_id(links, details, "left").selectExpr(
        *LINK_KEYS,
        "found IS NOT NULL AS has_profile",
        "user_name AS friend_name",
        "dob_text",
        "age",
    )


def compute_max_age_by_user(links_with_age: DataFrame) -> DataFrame:
    """Return (user_id, max_friend_age). The maximum is null if no friend's age is known."""
    return links_with_age.groupBy("user_id").agg(F.max("age").alias("max_friend_age"))


def find_oldest_friends(
    links: DataFrame, ages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return (user_id, friend_id, friend_name, age) for each user's oldest friends, including ties."""
    links_with_age = share(_join_on_friend_id(links, ages, "inner"))
    oldest = skew_join(
        links_with_age,
        compute_max_age_by_user(links_with_age).toDF("user_id", "age"),
        ["user_id", "age"],
        "left_semi",
    )
    return _with_friend_name(oldest, profiles).select(*LINK_KEYS, "friend_name", "age")


def find_oldest_mutual_friend(
    mutual_rows: DataFrame, ages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return (user_a, user_b, friend_id, friend_name, age) for each pair's oldest mutual friend.

    Ties are broken by the lowest friend_id.
    """
    rows_with_age = _join_on_friend_id(
        mutual_rows.filter("friend_id IS NOT NULL"), ages, "inner"
    )
    oldest_by_pair = rows_with_age.groupBy(*PAIR_KEYS).agg(
        F.expr("min(struct(-age AS youth, friend_id)) AS oldest")
    )
    oldest = oldest_by_pair.selectExpr(
        *PAIR_KEYS, "oldest.friend_id", "-oldest.youth AS age"
    )
    return _with_friend_name(oldest, profiles).select(
        *PAIR_KEYS, "friend_id", "friend_name", "age"
    )


def _build_age_histogram(df: DataFrame, key: str) -> DataFrame:
    """Build an age histogram per key, with cumulative counts.

    `rows` is the row count per key and age, `known` is the key's total count of non-null ages, and
    `reached` is the cumulative count of non-null ages up to and including this one.

    A key has one row per distinct age regardless of its link count, so window partitions stay small.
    """
    known_count_sql = "sum(if(age IS NULL, 0, rows))"
    return (
        df.groupBy(key, "age")
        .agg(F.count("*").alias("rows"))
        .selectExpr(
            "*",
            f"{known_count_sql} OVER (PARTITION BY {key} ORDER BY age ROWS UNBOUNDED PRECEDING) AS reached",
            f"{known_count_sql} OVER (PARTITION BY {key} ORDER BY age"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS known",
        )
    )


def _age_at_position_sql(position: str) -> str:
    """Return a SQL aggregate over a histogram for the age at a 1-based position in the sorted known ages."""
    return f"min(if(reached >= {position}, age, null))"


def compute_friend_age_stats(links: DataFrame, ages: DataFrame) -> DataFrame:
    """Compute friend_count, aged_count, and the exact min, max, mean and median known friend age per user."""
    histogram = _build_age_histogram(add_friend_ages(links, ages), "user_id")
    return histogram.groupBy("user_id").agg(
        F.expr("sum(rows) AS friend_count"),
        F.expr("max(known) AS aged_count"),
        F.expr("min(age) AS min_age"),
        F.expr("max(age) AS max_age"),
        F.expr("try_divide(sum(age * rows), max(known)) AS mean_age"),
        F.expr(
            f"({_age_at_position_sql('(known + 1) div 2')} + {_age_at_position_sql('known div 2 + 1')}) / 2 AS median_age"
        ),
    )


def compute_friend_age_quantiles(links: DataFrame, ages: DataFrame) -> DataFrame:
    """Compute link_count and friend age quantiles, grouped by the list owner's age_band.

    Age has low cardinality, so a histogram is exact and also smaller than a quantile sketch.
    """
    links_with_bands = join_endpoints(links, assign_age_bands(ages), ends=LINK_KEYS)
    histogram = _build_age_histogram(
        links_with_bands.selectExpr("band_a AS age_band", "age_b AS age"), "age_band"
    )
    return histogram.groupBy("age_band").agg(
        F.expr("sum(rows) AS link_count"),
        *(
            F.expr(_age_at_position_sql(f"{quantile} * known")).alias(name)
            for name, quantile in QUANTILES.items()
        ),
    )


def rank_users_by_friend_age(
    links: DataFrame, ages: DataFrame, profiles: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` users by mean friend age, with rank and name. Ties are broken by lowest id."""
    mean_ages = (
        _join_on_friend_id(links, ages, "inner")
        .groupBy("user_id")
        .agg(F.count("*").alias("aged_count"), F.avg("age").alias("mean_age"))
    )
    top_users = materialize(
        get_top_n(mean_ages, count, [F.desc("mean_age"), "user_id"], "user_rank")
    )
    top_profiles = profiles.join(top_users, "user_id", "left_semi")
    return top_users.join(top_profiles, "user_id", "left").select(
        "user_rank", "user_id", "user_name", "aged_count", "mean_age"
    )


def compute_age_mixing(common_counts: DataFrame, ages: DataFrame) -> DataFrame:
    """Compute the friendship count and mean number of mutual friends for each pair of age bands."""
    pairs_with_bands = join_endpoints(common_counts, assign_age_bands(ages).drop("age"))
    return pairs_with_bands.groupBy(
        F.least("band_a", "band_b").alias("band_low"),
        F.greatest("band_a", "band_b").alias("band_high"),
    ).agg(
        F.count("*").alias("friendship_count"),
        F.avg("common_count").alias("mean_common"),
    )


def find_upcoming_friend_birthdays(
    links: DataFrame, profiles: DataFrame, start: date | None = None, days: int = 7
) -> DataFrame:
    """Return listed friends whose next birthday falls within `days` days from `start` (default: today)."""
    start_date = date_or_today(start)
    birth_date = F.col("dob")
    birthday_this_year, birthday_next_year = (
        birthday_in_year(birth_date, F.year(start_date) + offset) for offset in (0, 1)
    )
    upcoming = (
        parse_birth_dates(profiles)
        .withColumn(
            "birthday",
            evaluate_once(
                F.when(birthday_this_year >= start_date, birthday_this_year).otherwise(
                    birthday_next_year
                )
            ),
        )
        .selectExpr(
            "user_id",
            "user_name AS friend_name",
            "birthday",
            "bigint(year(birthday) - year(dob)) AS turning",
        )
        .filter(
            (F.col("birthday") < F.date_add(start_date, days)) & (F.col("turning") > 0)
        )
    )
    reminders = _join_on_friend_id(links, share(upcoming), "inner")
    return reminders.selectExpr(
        *LINK_KEYS, "friend_name", "birthday", "turning AS turning_age"
    )
