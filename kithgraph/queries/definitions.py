"""CTEs shared by the DuckDB reference queries, written for readability rather than performance."""

import re


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _with_ages(profiles_sql: str) -> str:
    return f"""
        SELECT *, (20210228 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000 AS age
        FROM (
            SELECT *, CASE WHEN regexp_full_match(dob_text, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                            AND dob_text NOT LIKE '%/0000'
                           THEN try_strptime(dob_text, '%m/%d/%Y')::DATE END AS dob
            FROM ({profiles_sql}))"""


def _build_pair_ctes(prefix: str) -> dict[str, str]:
    """Build CTEs for pairs, their mutual friends and per-pair aggregates from `<prefix>links`."""
    return {
        f"{prefix}pairs": f"""
            SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
                   count(*) = 2 AS reciprocal
            FROM {prefix}links GROUP BY ALL""",
        f"{prefix}listed_by_b": f"""
            SELECT user_a, user_b, friend_id FROM {prefix}pairs JOIN {prefix}links ON user_id = user_b
            WHERE reciprocal""",
        f"{prefix}mutuals": f"""
            SELECT * FROM {prefix}listed_by_b b
            SEMI JOIN {prefix}links a ON a.user_id = user_a AND a.friend_id = b.friend_id""",
        f"{prefix}pair_lists": f"""
            SELECT user_a, user_b, reciprocal, count(friend_id) AS mutual_count,
                   coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS mutual_friends
            FROM {prefix}pairs LEFT JOIN {prefix}mutuals USING (user_a, user_b) GROUP BY ALL""",
        f"{prefix}pair_details": f"""
            SELECT user_a, user_b,
                   '[' || coalesce(string_agg(concat(user_name, ':', dob_text), ',' ORDER BY friend_id)
                                   FILTER (friend_id IS NOT NULL), '') || ']' AS details
            FROM {prefix}pairs
            LEFT JOIN {prefix}mutuals USING (user_a, user_b)
            LEFT JOIN {prefix}profiles ON user_id = friend_id
            GROUP BY ALL""",
    }


def _build_friend_ctes(prefix: str) -> dict[str, str]:
    """Build CTEs for reciprocal links, common friend counts and friend suggestions from `<prefix>links`."""
    return {
        f"{prefix}ties": f"""
            SELECT user_id, friend_id FROM {prefix}links INTERSECT SELECT friend_id, user_id FROM {prefix}links""",
        f"{prefix}friend_overlaps": f"""
            SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_count
            FROM {prefix}ties a JOIN {prefix}ties b USING (friend_id) WHERE a.user_id <> b.user_id GROUP BY ALL""",
        f"{prefix}suggestions": f"""
            SELECT user_a AS user_id,
                   row_number() OVER (PARTITION BY user_a ORDER BY common_count DESC, user_b) AS suggestion_rank,
                   user_b AS suggested_id, common_count
            FROM {prefix}friend_overlaps ANTI JOIN {prefix}ties t ON t.user_id = user_a AND t.friend_id = user_b
            WHERE common_count >= 2 QUALIFY suggestion_rank <= 10""",
    }


def _max_ages_sql(links_table: str, profiles_table: str) -> str:
    return f"""
        SELECT l.user_id, max(age) AS max_friend_age
        FROM {links_table} l LEFT JOIN {profiles_table} p ON p.user_id = friend_id GROUP BY ALL"""


# Listed in dependency order: each CTE may reference those before it.
SHARED_CTES = {
    "adjacency_fields": """
        SELECT *, CASE WHEN rtrim(line_text, chr(9)) = '' THEN []
                       ELSE string_split(rtrim(line_text, chr(9)), chr(9)) END AS fields
        FROM adjacency_lines""",
    "adjacency_ids": f"""
        SELECT *, user_id IS NULL OR list_count(friends) < len(friends) AS bad_id
        FROM (
            SELECT *, {_parse_id_sql("fields[1]")} AS user_id,
                   CASE WHEN rtrim(fields[2], ',') = '' THEN []
                        ELSE [{_parse_id_sql("entry")} FOR entry IN string_split(rtrim(fields[2], ','), ',')] END AS friends
            FROM adjacency_fields)""",
    "adjacency": "SELECT * FROM adjacency_ids WHERE len(fields) = 2 AND NOT bad_id",
    "text_links": """
        SELECT user_id, friend_id, count(*) AS times_listed
        FROM (SELECT user_id, unnest(friends) AS friend_id FROM adjacency)
        WHERE user_id <> friend_id GROUP BY ALL""",
    "profile_fields": f"""
        SELECT *, {_parse_id_sql("fields[1]")} AS user_id
        FROM (SELECT *, string_split(rtrim(line_text, ','), ',') AS fields FROM profile_lines)""",
    "text_profiles": _with_ages(
        """SELECT user_id, fields[2] AS user_name, fields[10] AS dob_text
           FROM profile_fields WHERE len(fields) = 10 AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, line_no DESC) = 1"""
    ),
    "profiles": _with_ages(
        """SELECT * FROM profile_records WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_id DESC) = 1"""
    ),
    "links": "SELECT DISTINCT user_id, friend_id FROM friend_links WHERE user_id <> friend_id",
    "changes": """
        SELECT DISTINCT * FROM link_changes
        WHERE user_id <> friend_id AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove')""",
    "link_events": """
        SELECT user_id, friend_id, changed_at, change_id, change_kind = 'add' AS present FROM changes
        UNION ALL SELECT user_id, friend_id, NULL, NULL, true FROM links""",
    "new_links": """
        SELECT user_id, friend_id, change_id FROM link_events
        QUALIFY present AND 1 = row_number() OVER (
            PARTITION BY user_id, friend_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)""",
    **_build_pair_ctes(""),
    **_build_pair_ctes("text_"),
    **_build_pair_ctes("new_"),
    "max_ages": _max_ages_sql("links", "profiles"),
    "new_max_ages": _max_ages_sql("new_links", "profiles"),
    "text_max_ages": _max_ages_sql("text_links", "text_profiles"),
    "aged_links": """
        SELECT l.user_id, friend_id, p.* EXCLUDE (user_id)
        FROM links l LEFT JOIN profiles p ON p.user_id = friend_id""",
    **_build_friend_ctes(""),
    **_build_friend_ctes("new_"),
    "degrees": "SELECT user_id, count(*) AS friend_count FROM ties GROUP BY ALL",
    "friendships": """
        SELECT t.user_id AS user_a, t.friend_id AS user_b, count(a.friend_id) AS common_count
        FROM ties t
        JOIN ties b ON b.user_id = t.friend_id
        LEFT JOIN ties a ON a.user_id = t.user_id AND a.friend_id = b.friend_id
        WHERE t.user_id < t.friend_id GROUP BY ALL""",
    "requested": """
        SELECT DISTINCT least(user_id, other_id) AS user_a, greatest(user_id, other_id) AS user_b
        FROM pair_requests WHERE user_id <> other_id""",
    "uploads": """
        SELECT DISTINCT * FROM list_uploads
        WHERE user_id IS NOT NULL AND friends IS NOT NULL AND uploaded_at IS NOT NULL""",
    "upload_entries": """
        SELECT DISTINCT * FROM (SELECT upload_id, user_id, unnest(friends) AS friend_id FROM uploads)
        WHERE user_id <> friend_id""",
}


def build_statement(select_sql: str, **extra_ctes: str) -> str:
    """Build a full SQL statement from `select_sql` and the shared and extra CTEs that it depends on."""
    required_ctes, combined_sql = [], select_sql
    for name, definition in reversed({**SHARED_CTES, **extra_ctes}.items()):
        if re.search(rf"\b{name}\b", combined_sql):
            required_ctes.append(f"{name} AS MATERIALIZED ({definition})")
            combined_sql += f" {definition}"
    return (
        f"WITH {', '.join(reversed(required_ctes))} {select_sql}"
        if required_ctes
        else select_sql
    )
