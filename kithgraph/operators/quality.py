"""Data quality checks for the assumptions that the reports make about their inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.profiles import parse_birth_dates

FINDING_TYPES = ("null_id", "self_link", "repeat", "one_sided", "sound")


def link_findings(links: DataFrame) -> DataFrame:
    """Classify every raw link, returning (user_id, friend_id, finding, row_count).

    Identical rows with the same finding are aggregated, so duplicates do not inflate the output.
    """
    is_reversed = "coalesce(user_id > friend_id, false)"
    direction_counts = links.groupBy(
        F.expr(f"if({is_reversed}, friend_id, user_id) AS low"),
        F.expr(f"if({is_reversed}, user_id, friend_id) AS high"),
    ).agg(
        F.expr(f"count_if(NOT {is_reversed}) AS up"),
        F.expr(f"count_if({is_reversed}) AS down"),
    )
    distinct_links = direction_counts.selectExpr(
        "stack(2, low, high, up, down, high, low, down, up) AS (user_id, friend_id, copies, returns)"
    ).filter("copies > 0")
    classified = distinct_links.selectExpr(
        "*",
        """CASE WHEN user_id IS NULL OR friend_id IS NULL THEN 'null_id'
                WHEN user_id = friend_id THEN 'self_link'
                WHEN returns = 0 THEN 'one_sided' ELSE 'sound' END AS verdict""",
        "if(user_id <> friend_id, copies - 1, 0) AS repeats",
    )
    unpivot_sql = (
        "stack(2, verdict, copies - repeats, 'repeat', repeats) AS (finding, row_count)"
    )
    return classified.selectExpr("user_id", "friend_id", unpivot_sql).filter(
        "row_count > 0"
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return (finding, row_count, user_count) for every finding type, including those with no rows."""
    finding_types = findings.sparkSession.tvf.explode(F.lit(list(FINDING_TYPES)))
    return (
        findings.unionByName(
            finding_types.selectExpr("col AS finding", "0L AS row_count"),
            allowMissingColumns=True,
        )
        .groupBy("finding")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def find_missing_profiles(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (friend_id, problem, listed_by) for friends in cleaned links who lack a profile or valid birth date."""
    in_degrees = links.groupBy("friend_id").agg(F.count("*").alias("listed_by"))
    status_sql = "CASE WHEN dob IS NOT NULL THEN 'fine' WHEN dob_text <> '' THEN 'bad_date' ELSE 'no_date' END"
    profile_statuses = parse_birth_dates(profiles).selectExpr(
        "user_id AS friend_id", f"{status_sql} AS problem"
    )
    problems = in_degrees.join(profile_statuses, "friend_id", "left").filter(
        "NOT problem <=> 'fine'"
    )
    return problems.selectExpr(
        "friend_id", "coalesce(problem, 'no_profile') AS problem", "listed_by"
    )
