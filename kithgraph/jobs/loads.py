"""Jobs that convert between text exports and typed tables, and quarantine invalid rows.

Every job fails if its output directory already exists.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.links import (
    symmetrize_pairs,
    count_link_occurrences,
    explode_adjacency,
    chunk_friend_lists,
    format_friend_lists,
    friendships,
)
from kithgraph.operators.parsing import validate_adjacency_lines, validate_profile_lines
from kithgraph.operators.quality import link_findings, summarize_findings
from kithgraph.plans.scratch import materialize, scratch_scope, share
from kithgraph.sources import files
from kithgraph.sources.tables import write_table
from kithgraph.sources.text import read_adjacency, read_profiles, write_result

log = logging.getLogger(__name__)


def load_adjacency(
    spark: SparkSession, text_path: str, table_path: str, on_error: str = "fail"
) -> DataFrame:
    """Write and return (user_id, friend_id, times_listed) for the links in adjacency text."""
    return write_table(
        count_link_occurrences(
            explode_adjacency(read_adjacency(spark, text_path, on_error))
        ),
        table_path,
    )


def load_profiles(
    spark: SparkSession, text_path: str, table_path: str, on_error: str = "fail"
) -> DataFrame:
    """Write and return (user_id, user_name, dob_text, dob), deduplicated to the last line per user."""
    return write_table(read_profiles(spark, text_path, on_error), table_path)


def export_adjacency(links: DataFrame, text_path: str) -> None:
    """Write reciprocal links as well-formed adjacency text: symmetric, with one line per user."""
    files.require_absent(links.sparkSession, text_path)
    with scratch_scope(links.sparkSession):
        friend_lists = format_friend_lists(symmetrize_pairs(share(friendships(links))))
        write_result(
            friend_lists.selectExpr("string(user_id) AS key", "friends AS value"),
            text_path,
        )


def export_adjacency_chunked(links: DataFrame, text_path: str, chunk_size: int) -> None:
    """Like `export_adjacency`, but with at most `chunk_size` ids per line, so that no list is too long to write."""
    files.require_absent(links.sparkSession, text_path)
    with scratch_scope(links.sparkSession):
        chunks = share(
            chunk_friend_lists(symmetrize_pairs(share(friendships(links))), chunk_size)
        )
        lines = chunks.selectExpr(
            "string(user_id) AS key", "friends AS value", "piece_no"
        )
        write_result(lines, text_path, then_by=["piece_no"])


def audit_links(links: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine links that fail data quality checks, with their finding, and return the totals per finding."""
    files.require_absent(links.sparkSession, quarantine_path)
    findings = materialize(link_findings(links))
    write_table(findings.filter("finding <> 'sound'"), quarantine_path)
    return summarize_findings(findings)


def quarantine_lines(
    adjacency_lines: DataFrame, profile_lines: DataFrame, quarantine_path: str
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Quarantine every archived line that the reports skip or fail on, with its source and rejection reason.

    Returns the quarantine table and the counts of lines read, kept and rejected per input. The counts
    are collected in the same pass and also saved alongside the table as `_summary.json`.
    """
    checked = {
        "adjacency": validate_adjacency_lines(adjacency_lines),
        "profiles": validate_profile_lines(profile_lines),
    }
    lines = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(name).alias("input_name"),
                "source_file",
                "line_no",
                "reason",
                "line_text",
            )
            for name, df in checked.items()
        ),
    )
    predicates = {
        "read": "true",
        "kept": "reason IS NULL",
        "rejected": "reason IS NOT NULL",
    }
    count_aggs = (
        F.struct(
            *(
                F.expr(f"count_if(input_name = '{name}' AND {sql}) AS {key}")
                for key, sql in predicates.items()
            )
        ).alias(name)
        for name in checked
    )
    observation = Observation()
    rejected = write_table(
        lines.observe(observation, *count_aggs).filter(predicates["rejected"]),
        quarantine_path,
    )
    summary = {name: counts.asDict() for name, counts in observation.get.items()}
    files.write_json(lines.sparkSession, f"{quarantine_path}/_summary.json", summary)
    log.info("checked lines: %s", summary)
    return rejected, summary
