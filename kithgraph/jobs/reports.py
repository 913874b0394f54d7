"""Jobs that read text inputs and write the standard reports as text files.

Every job raises if its output directory already exists or any stage fails. A line with a
non-integer id fails the job unless `on_error` is "drop".
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import reports
from kithgraph.operators.mutual import get_top_pairs_with_ties
from kithgraph.plans.scratch import materialize, scratch_scope
from kithgraph.sources import files
from kithgraph.sources.text import (
    has_success_marker,
    read_adjacency,
    read_pair_counts,
    read_profile_records,
    read_profiles,
    validate_profile_ids,
    write_result,
)

log = logging.getLogger(__name__)

REPORT_NAMES = (
    "mutual_friends_for_pairs",
    "max_mutual_pairs",
    "mutual_friend_details",
    "max_friend_age",
)


def run_mutual_friends(
    spark: SparkSession,
    adjacency_path: str,
    output_path: str,
    pairs: Sequence[tuple[int, int]] = reports.DEFAULT_PAIRS,
    on_error: str = "fail",
) -> None:
    """Write `a,b<TAB>id,id` for each of the given pairs in which either user lists the other."""
    files.require_absent(spark, output_path)
    with scratch_scope(spark):
        mutual_friends = reports.get_mutual_friends_for_pairs(
            read_adjacency(spark, adjacency_path, on_error), pairs
        )
        write_result(reports.format_mutual_friends(mutual_friends), output_path)


def run_pair_counts(
    spark: SparkSession, adjacency_path: str, counts_path: str, on_error: str = "fail"
) -> None:
    """Write `a,b<TAB>count` for every pair, including zero counts."""
    files.require_absent(spark, counts_path)
    with scratch_scope(spark):
        counts = reports.compute_pair_counts(
            read_adjacency(spark, adjacency_path, on_error)
        )
        write_result(reports.format_counts(counts), counts_path)


def _format_top_pairs(spark: SparkSession, counts_path: str) -> DataFrame:
    # Materialize so the text is parsed only once. The max, filter and sort then scan numeric columns.
    return reports.format_counts(
        get_top_pairs_with_ties(materialize(read_pair_counts(spark, counts_path)))
    )


def run_max_mutual_pairs(
    spark: SparkSession,
    adjacency_path: str,
    counts_path: str,
    output_path: str,
    on_error: str = "fail",
) -> None:
    """Save the counts of all pairs, then write the pairs tied for the highest saved count."""
    files.require_absent(spark, output_path)
    run_pair_counts(spark, adjacency_path, counts_path, on_error)
    with scratch_scope(spark):
        write_result(_format_top_pairs(spark, counts_path), output_path)


def run_mutual_friend_details(
    spark: SparkSession,
    adjacency_path: str,
    profiles_path: str,
    first: int,
    second: int,
    output_path: str,
    on_error: str = "fail",
) -> None:
    """Write `a,b<TAB>[name:date,name:date]` for the mutual friends of two users."""
    files.require_absent(spark, output_path)
    if on_error == "fail":
        # Spark may skip the profile scan when there are no mutual friends; an invalid id must still fail the job.
        validate_profile_ids(spark, profiles_path)
    with scratch_scope(spark):
        adjacency = read_adjacency(spark, adjacency_path, on_error)
        records = read_profile_records(spark, profiles_path, on_error)
        details = reports.get_mutual_friend_details(
            adjacency, records, first, second, order="line_order"
        )
        write_result(reports.format_details(details), output_path, single_file=True)


def run_max_friend_age(
    spark: SparkSession,
    adjacency_path: str,
    profiles_path: str,
    output_path: str,
    as_of: date | None = None,
    on_error: str = "fail",
) -> None:
    """Write `user<TAB>age` with the age of each user's oldest friend on `as_of` (default: today)."""
    files.require_absent(spark, output_path)
    with scratch_scope(spark):
        adjacency = read_adjacency(spark, adjacency_path, on_error)
        profiles = read_profiles(spark, profiles_path, on_error)
        write_result(
            reports.format_max_ages(
                reports.compute_max_friend_age(adjacency, profiles, as_of)
            ),
            output_path,
        )


def _record_or_validate_parameters(
    spark: SparkSession, output_path: str, as_of: date | None, **extra_params
) -> date:
    """Save a new run's parameters, or validate a restart against the saved ones. Return the run's as-of date."""
    path = f"{output_path}/_parameters.json"
    saved = files.read_json(spark, path) if files.exists(spark, path) else None
    if as_of is None:
        as_of = (
            date.fromisoformat(saved["as_of"])
            if saved
            else spark.sql("SELECT current_date()").first()[0]
        )
    parameters = {"as_of": as_of.isoformat(), **extra_params}
    if saved is None:
        files.write_json(spark, path, parameters)
    elif saved != parameters:
        raise ValueError(
            f"{output_path} belongs to a run with other parameters: {saved}"
        )
    return as_of


def run_all_reports(
    spark: SparkSession,
    adjacency_path: str,
    profiles_path: str,
    first: int,
    second: int,
    output_path: str,
    pairs: Sequence[tuple[int, int]] = reports.DEFAULT_PAIRS,
    as_of: date | None = None,
    on_error: str = "fail",
) -> list[str]:
    """Write the pair counts and all four reports, each to its own directory, parsing each input once.

    A restarted run skips completed outputs and reuses the original as-of date. Partial outputs are
    moved to `_unfinished` and recomputed. Returns the names of the directories written by this call.
    """
    run_date = _record_or_validate_parameters(
        spark,
        output_path,
        as_of,
        inputs=[adjacency_path, profiles_path],
        detail_pair=sorted((first, second)),
        pairs=sorted(sorted(pair) for pair in pairs),
        on_error=on_error,
    )
    adjacency = cache(
        lambda: materialize(read_adjacency(spark, adjacency_path, on_error))
    )
    profiles = cache(lambda: materialize(read_profiles(spark, profiles_path, on_error)))
    stages = {
        "mutual_friends_for_pairs": lambda: reports.format_mutual_friends(
            reports.get_mutual_friends_for_pairs(adjacency(), pairs)
        ),
        "pair_counts": lambda: reports.format_counts(
            reports.compute_pair_counts(adjacency())
        ),
        "max_mutual_pairs": lambda: _format_top_pairs(
            spark, f"{output_path}/pair_counts"
        ),
        "mutual_friend_details": lambda: reports.format_details(
            reports.get_mutual_friend_details(adjacency(), profiles(), first, second)
        ),
        "max_friend_age": lambda: reports.format_max_ages(
            reports.compute_max_friend_age(adjacency(), profiles(), run_date)
        ),
    }
    written = []
    with scratch_scope(spark):
        for name, build_report in stages.items():
            report_path = f"{output_path}/{name}"
            if has_success_marker(spark, report_path):
                log.info("keeping finished output %s", report_path)
                continue
            if files.exists(spark, report_path):
                files.rename(
                    spark,
                    report_path,
                    f"{output_path}/_unfinished/{name}-{uuid.uuid4().hex}",
                )
            write_result(build_report(), report_path)
            written.append(name)
    return written
