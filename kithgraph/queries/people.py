"""Queries on the ages, names and birthdays of users and their friends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import ages, mutual, profiles, quality
from kithgraph.queries.definitions import build_statement
from kithgraph.queries.inputs import SNAPSHOT_DATE, Inputs

USER_AGES_SQL = build_statement("SELECT user_id, dob, age FROM profiles")


def user_ages(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each user's birth date and age from their latest profile."""
    return profiles.add_ages(Inputs(spark, data_dir).profiles(), as_of).select(
        "user_id", "dob", "age"
    )


FRIEND_DETAILS_SQL = build_statement(
    """SELECT user_id, friend_id, record_id IS NOT NULL AS has_profile, user_name AS friend_name, dob_text, age
       FROM aged_links"""
)


def friend_details(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Enrich each link with the friend's name, raw birth date and age."""
    inputs = Inputs(spark, data_dir)
    return ages.add_friend_details(inputs.links(), inputs.profiles(), as_of)


MISSING_PROFILES_SQL = build_statement(
    """SELECT friend_id, CASE WHEN record_id IS NULL THEN 'no_profile'
                              WHEN coalesce(dob_text, '') = '' THEN 'no_date' ELSE 'bad_date' END AS problem,
              count(*) AS listed_by
       FROM aged_links WHERE dob IS NULL GROUP BY ALL"""
)


def missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed friends with no profile or no valid birth date, and count the users who list each."""
    inputs = Inputs(spark, data_dir)
    return quality.find_missing_profiles(inputs.links(), inputs.profiles())


OLDEST_FRIENDS_SQL = build_statement(
    """SELECT user_id, friend_id, user_name AS friend_name, age
       FROM aged_links QUALIFY age = max(age) OVER (PARTITION BY user_id)"""
)


def oldest_friends(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the names and ages of each user's oldest friends, including ties."""
    inputs = Inputs(spark, data_dir)
    return ages.find_oldest_friends(
        inputs.links(), inputs.ages(as_of), inputs.profiles()
    )


FRIEND_AGE_STATS_SQL = build_statement(
    """SELECT user_id, count(*) AS friend_count, count(age) AS aged_count, min(age) AS min_age, max(age) AS max_age,
              avg(age) AS mean_age, median(age::DOUBLE) AS median_age
       FROM aged_links GROUP BY ALL"""
)


def friend_age_stats(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the minimum, maximum, mean and median age of each user's friends."""
    inputs = Inputs(spark, data_dir)
    return ages.compute_friend_age_stats(inputs.links(), inputs.ages(as_of))


TOP_USERS_BY_FRIEND_AGE_SQL = build_statement(
    """SELECT row_number() OVER (ORDER BY mean_age DESC, user_id) AS user_rank, user_id, user_name, aged_count, mean_age
       FROM means LEFT JOIN profiles USING (user_id) WHERE aged_count > 0 QUALIFY user_rank <= 10""",
    means="SELECT user_id, count(age) AS aged_count, avg(age) AS mean_age FROM aged_links GROUP BY ALL",
)


def top_users_by_friend_age(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the ten users with the highest mean friend age."""
    inputs = Inputs(spark, data_dir)
    return ages.rank_users_by_friend_age(
        inputs.links(), inputs.ages(as_of), inputs.profiles()
    )


OLDEST_MUTUAL_FRIEND_SQL = build_statement(
    """SELECT user_a, user_b, friend_id, user_name AS friend_name, age
       FROM mutuals JOIN profiles ON user_id = friend_id WHERE age IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY age DESC, friend_id) = 1"""
)


def oldest_mutual_friend(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the name and age of each pair's oldest mutual friend."""
    inputs = Inputs(spark, data_dir)
    return ages.find_oldest_mutual_friend(
        mutual.build_mutual_rows(inputs.raw_links()),
        inputs.ages(as_of),
        inputs.profiles(),
    )


AGE_MIXING_SQL = build_statement(
    """SELECT least(a.age, b.age) // 10 * 10 AS band_low, greatest(a.age, b.age) // 10 * 10 AS band_high,
              count(*) AS friendship_count, avg(common_count) AS mean_common
       FROM friendships JOIN profiles a ON a.user_id = user_a JOIN profiles b ON b.user_id = user_b
       WHERE a.age >= 0 AND b.age >= 0 GROUP BY ALL"""
)


def age_mixing(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the friendship count and mean mutual friend count for each pair of age bands."""
    inputs = Inputs(spark, data_dir)
    return ages.compute_age_mixing(
        inputs.upward_lists().common_counts(), inputs.ages(as_of)
    )


FRIEND_BIRTHDAYS_SQL = build_statement(
    """SELECT user_id, friend_id, user_name AS friend_name,
              ('2021-' || replace(strftime(dob, '%m-%d'), '02-29', '03-01'))::DATE AS birthday,
              2021 - year(dob) AS turning_age
       FROM aged_links WHERE year(dob) < 2021 AND birthday BETWEEN DATE '2021-02-28' AND DATE '2021-03-06'"""
)


def friend_birthdays(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find each user's friends whose birthday falls in the week starting on `as_of`."""
    inputs = Inputs(spark, data_dir)
    return ages.find_upcoming_friend_birthdays(inputs.links(), inputs.profiles(), as_of)


FRIEND_AGE_QUANTILES_SQL = build_statement(
    """SELECT p.age // 10 * 10 AS age_band, count(*) AS link_count, quantile_disc(l.age, 0.1) AS age_p10,
              quantile_disc(l.age, 0.5) AS age_p50, quantile_disc(l.age, 0.9) AS age_p90
       FROM aged_links l JOIN profiles p USING (user_id) WHERE l.age >= 0 AND p.age >= 0 GROUP BY ALL"""
)


def approx_friend_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate friend age quantiles for each user age band."""
    inputs = Inputs(spark, data_dir)
    return ages.compute_friend_age_quantiles(inputs.links(), inputs.ages(as_of))
