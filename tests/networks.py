"""Small test datasets. All names, dates and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def timestamp_at(minutes: float) -> datetime:
    return datetime(2021, 3, 10, tzinfo=UTC) + timedelta(minutes=minutes)


def make_bidirectional_links(pairs) -> list[tuple[int, int]]:
    return [link for a, b in pairs for link in ((a, b), (b, a))]


def generate_varied_links(seed: int = 7) -> list[tuple]:
    """Generate links covering a range of graph structures and edge cases.

    Includes communities, hubs with shared neighbors, overlapping cliques, a long path,
    disconnected components, boundary IDs and invalid rows.
    """
    rng = random.Random(seed)
    users = range(100, 400)
    pairs = [
        pair
        for start in users[::12]
        for pair in combinations(range(start, start + 12), 2)
        if rng.random() < 0.45
    ]
    pairs += [tuple(rng.sample(users, 2)) for _ in range(60)]
    pairs += [(0, user) for user in users if rng.random() < 0.4]
    pairs += [
        (hub, user) for hub in range(1, 9) for user in users[:70] if rng.random() < 0.6
    ]
    pairs += [(0, 1), (0, 2), (1, 2)]
    pairs += [
        *combinations([LOWEST_ID, -5, 500, 501, 502, 503, HIGHEST_ID], 2),
        *combinations(range(501, 507), 2),
    ]
    pairs += [
        (506, 399),
        *pairwise([100, *range(600, 612)]),
        *pairwise(range(700, 706)),
        (800, 801),
    ]
    one_way_links = [tuple(rng.sample(users, 2)) for _ in range(120)] + [
        (900, 901),
        (901, 902),
        (902, 900),
        (100, 903),
    ]
    dirty_links = [(None, 1), (1, None), (None, None), (101, 101), (950, 950)] + [
        (102, 0)
    ] * 50
    return make_bidirectional_links(pairs) + one_way_links + dirty_links


def _profile_line(user, name, birth_date) -> str:
    return f"{user},{name},a,b,c,d,e,f,g,{birth_date}"


def _edge_case_lines() -> dict[str, list[tuple]]:
    adjacency = [
        "\ufeff0\t1,77",
        *(
            "",
            "\t",
            "7\t",
            "7",
            "7\t1\t2",
            "\t1",
            "7\t,",
            "7\t1,2,\t\t",
            "+007\t-0,+1,7,0008,8",
        ),
        *("7\t1,x", "7\t1,,2", "7\t,1", "7\t1, 2", " 7\t3", "7\t3.0"),
        *("7\t\uff13", "7\t-", "7\t1-2", "7\u2028\t4"),
        f"7\t{HIGHEST_ID + 1}",
        f"{HIGHEST_ID}\t{LOWEST_ID},0,1",
        f"{LOWEST_ID}\t{HIGHEST_ID},0,1",
        f"0\t7,8,9,{HIGHEST_ID}",
        f"1\t9,8,7,{HIGHEST_ID}",
    ]
    profiles = [
        ("a b.txt", _profile_line(7, "First", "1/1/1950")),
        ("a+b.txt", _profile_line("+07", 'Sec:"ond\t', "02/29/2000")),
        ("a+b.txt", _profile_line(7, "Dateless", "")),
        ("Z.txt", _profile_line(7, "Early", "1/1/1900")),
        ("é.txt", _profile_line(8, "", "2/30/1990") + ",,"),
        ("é.txt", _profile_line(" 9", "Spaced", "1/1/1990")),
        ("é.txt", _profile_line(9, "Long", "1/1/1990,extra")),
        ("é.txt", _profile_line(HIGHEST_ID, "Far", "3/1/2030")),
    ]
    return {
        "adjacency_lines": [
            ("!first.txt", line_number, text)
            for line_number, text in enumerate(adjacency, 1)
        ],
        "profile_lines": [
            (file_name, line_number, text)
            for line_number, (file_name, text) in enumerate(profiles, 1)
        ],
    }


def _edge_case_records(rng: random.Random) -> list[tuple]:
    dates = [
        "2/29/2000",
        "02/28/1990",
        "3/6/1980",
        "3/7/1980",
        "1/1/0001",
        "1/1/0000",
        "10/10/1582",
        "2/29/1900",
    ]
    dates += [
        "3/1/2021",
        "2/27/2022",
        "12/31/9999",
        "1/1/70",
        "1/1/1990\n",
        " 1/1/1990",
        "\uff11/1/1990",
        "",
        None,
    ]
    names = ["Ann", " ann ", "ANN", "Änn", "A\u0308nn", "\tAnn", "a:b]", "", "  ", None]
    records = [(user, rng.choice(names), rng.choice(dates)) for user in range(160, 400)]
    records += [
        (user, rng.choice(names[:4]), rng.choice(["1/1/1970", "01/01/1970"]))
        for user in range(100, 160)
    ]
    records += [(2, rng.choice(names[-3:]), rng.choice(dates[-2:])) for _ in range(120)]
    records += [(None, "Nobody", "1/1/1990"), (LOWEST_ID, "Low", "5/5/1955")]
    return [(10**6 + i, *record) for i, record in enumerate(records)]


def _edge_case_changes(rng: random.Random) -> list[tuple]:
    users = [0, 1, 2, *range(100, 112)]
    change_types = ["add", "add", "remove"]
    changes = [
        (1, 0, rng.choice(change_types), timestamp_at(rng.randrange(60)))
        for _ in range(120)
    ]
    changes += [
        (
            *rng.sample(users, 2),
            rng.choice(change_types),
            timestamp_at(rng.randrange(60)),
        )
        for _ in range(150)
    ]
    changes += [
        (3, user, "add", timestamp_at(5 + user % 11)) for user in range(200, 222)
    ]
    changes += [
        (800, 801, "remove", timestamp_at(0)),
        (801, 800, "remove", timestamp_at(0)),
        (990, 0, "remove", timestamp_at(0)),
    ]
    minutes_per_week = 7 * 24 * 60
    changes += [
        (970, 971, "add", timestamp_at(0)),
        (971, 970, "add", timestamp_at(minutes_per_week)),
    ]
    changes += [
        (972, 973, "add", timestamp_at(0)),
        (973, 972, "add", timestamp_at(minutes_per_week + 1e-6)),
    ]
    changes += [
        (None, 1, "add", timestamp_at(1)),
        (1, 1, "add", timestamp_at(1)),
        (1, 5, "add", None),
    ]
    changes += [
        (1, 5, change_type, timestamp_at(1)) for change_type in (None, "ADD", "remove ")
    ]
    delays = [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
    rows = [
        (10**6 + i, *change, (change[3] or timestamp_at(0)) + rng.choice(delays))
        for i, change in enumerate(changes)
    ]
    return rows + rows[::5] + [rows[0]] * 40


def _edge_case_requests(rng: random.Random) -> list[tuple]:
    requests = [(1, user, timestamp_at(rng.randrange(60))) for user in range(100, 160)]
    requests += [
        (*rng.sample([0, 1, 2], 2), timestamp_at(minute)) for minute in range(-5, 70)
    ]
    requests += [
        (600, 603, timestamp_at(0)),
        (604, 600, timestamp_at(0)),
        (LOWEST_ID, HIGHEST_ID, timestamp_at(0)),
        (0, 1, None),
    ]
    requests += [
        (None, 1, timestamp_at(0)),
        (None, None, None),
        (1, 1, timestamp_at(0)),
        (-1, -2, timestamp_at(0)),
    ]
    rows = [(10**6 + i, *request) for i, request in enumerate(requests)]
    return rows + rows[::4]


def _edge_case_uploads(rng: random.Random) -> list[tuple]:
    entries = [None, 1, 0, 0, *range(100, 110)]
    uploads = [
        (1, rng.sample(entries, rng.randrange(8)), timestamp_at(rng.randrange(20)))
        for _ in range(50)
    ]
    uploads += [
        (0, list(range(90, 200)), timestamp_at(1)),
        (800, [], timestamp_at(1)),
        (999, [None, 999], timestamp_at(1)),
    ]
    uploads += [
        (None, [1], timestamp_at(1)),
        (2, None, timestamp_at(1)),
        (2, [1], None),
    ]
    rows = [(10**6 + i, *upload) for i, upload in enumerate(uploads)]
    return rows + rows[::3]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every table, covering hot keys, duplicates, timestamp ties, boundary values and nulls."""
    rng = random.Random(11)
    return {
        **_edge_case_lines(),
        "friend_links": generate_varied_links(),
        "profile_records": _edge_case_records(rng),
        "link_changes": _edge_case_changes(rng),
        "pair_requests": _edge_case_requests(rng),
        "list_uploads": _edge_case_uploads(rng),
    }


def generate_rows_with_signal() -> dict[str, list[tuple]]:
    """Generate the edge-case rows plus a network with a learnable signal.

    Communities contain users of similar age, and unconnected users in the same community often form
    new links. Fake accounts link to random users, who rarely reciprocate. Some review labels are
    flipped and some birth years are outliers.
    """
    rng = random.Random(5)
    rows = generate_edge_case_rows()
    real_users = range(10_000, 11_600)
    fake_users = range(20_000, 20_200)
    communities = [range(start, start + 20) for start in real_users[::20]]
    community_pairs = [
        pair for community in communities for pair in combinations(community, 2)
    ]
    random_pairs = [tuple(rng.sample(real_users, 2)) for _ in range(4000)]
    spam_links = [
        (fake_user, user)
        for fake_user in fake_users
        for user in rng.sample(real_users, rng.randrange(4, 16))
    ]
    rows["friend_links"] += make_bidirectional_links(
        rng.sample(community_pairs, 5000) + random_pairs[:400] + spam_links[::4]
    )
    rows["friend_links"] += (
        spam_links + random_pairs[400:2500] + [(user, 0) for user in real_users]
    )

    birth_years = {
        user: 1940 + i % 60 + rng.randrange(5)
        for i, community in enumerate(communities)
        for user in community
    }
    birth_years |= dict.fromkeys(rng.sample(real_users, 60), 1900)
    rows["profile_records"] += [
        (user, user, "Ann", f"6/1/{year}")
        for user, year in birth_years.items()
        if user % 13
    ]

    labels = [
        (user, (user in fake_users) != (rng.random() < 0.03))
        for user in [*real_users[::2], *fake_users]
    ]
    labels += [
        (None, True),
        (fake_users[0], None),
        (real_users[2], True),
        (real_users[2], False),
    ]
    rows["account_reviews"] = [(i, *label) for i, label in enumerate(labels)]

    community_requests = rng.sample(community_pairs, 2000)
    random_requests = random_pairs[2500:]
    rows["pair_requests"] += [
        (i, *pair, timestamp_at(0))
        for i, pair in enumerate(community_requests + random_requests)
    ]
    added_links = community_requests[::2] + random_requests[::10]
    rows["link_changes"] += [
        (i, *pair, "add", timestamp_at(1), timestamp_at(1))
        for i, pair in enumerate(added_links)
    ]
    return rows
