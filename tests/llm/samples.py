"""Small test corpora. All text is synthetic."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that the operators use for their own output or intermediate columns.
CLASHING_NAMES = (
    *(
        "bytes",
        "component_id",
        "count",
        "decoded",
        "digest",
        "group",
        "host",
        "ids",
        "kept",
        "label",
        "language",
    ),
    *(
        "marks",
        "quality",
        "rank",
        "record",
        "row",
        "score",
        "shard",
        "size",
        "statistics",
        "toxicity",
        "verdict",
    ),
    *("audit", "cost", "draw", "number", "origin", "position", "signature", "target"),
    "odd.name",
)


def generate_text(seed: int, num_words: int, letters: str = "aeilnorst") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, generate_text(5, 60)),
    (None, generate_text(5, 60)),
    (None, None),
    (7, generate_text(7, 30_000)),
    (8, "x" * 20_000),
    (9, "İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301a 漢字かな 🙂\u00a0a\u2003b\x00c\x1cd\x85e"),
    (10, "it's <|endoftext|>\n <|endoftext|>  we'll 12345 !!!   \n\n end "),
    (-(2**63), "12 345 ... !?"),
    (2**63 - 1, "Two words"),
]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def documents(spark, rows, clashing: bool = False):
    docs = make_df(spark, "doc_id bigint, text string", rows)
    return with_clashing_columns(docs) if clashing else docs


def create_labels_df(spark, rows, label_type: str = "bigint"):
    return make_df(spark, f"doc_id bigint, label {label_type}", rows)


def generate_chat_turns(
    conv_id: int | None, num_turns: int, rng: random.Random
) -> list[tuple]:
    """Generate one conversation with turn gaps, duplicate turn numbers, nulls, invalid roles and all text fault types."""
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    edge_case_texts = [
        None,
        "",
        " \t\v\f\r\n",
        "\u00a0",
        "Again.",
        "Again.",
        "So?\v\n",
        "Cut. off",
        "🙂",
    ]
    return [
        (
            conv_id,
            rng.choice([turn] * 6 + [None, 0, turn + 3]),
            rng.choice(roles),
            (
                rng.choice(edge_case_texts)
                if rng.random() < 0.3
                else generate_text(rng.randrange(10**6), 5)
            ),
        )
        for turn in range(num_turns)
    ]


def create_conversations_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def generate_chunk_boundary_texts() -> list[str]:
    """Generate texts whose words, sentences and multibyte characters span potential chunk boundaries."""
    rng = random.Random(2)
    fragments = [
        "grubbo",
        " ",
        " ",
        " ",
        ". ",
        "!",
        "\n",
        "É",
        "İ",
        "🙂",
        "漢字。",
        "e\u0301",
        "ab",
        "tale ",
        "3.5",
        "x" * 70,
    ]
    mixed_texts = ["".join(rng.choices(fragments, k=3000)) for _ in range(6)]
    return [
        *mixed_texts,
        "grubbo " + "calm " * 900 + "grubbins",
        "x" * 2000 + "grubbo" * 500,
        "." * 3000 + "a",
        "",
    ]


# Buffers may outlive a measurement, so keep the pools that track them alive.
_TRACKING_MEMORY_POOLS = []


def measure_peak_memory_mb(compute_fn, text: str) -> tuple:
    """Run `compute_fn` on a single-text array; return its result and peak Python, NumPy and Arrow memory in MB."""
    texts = pa.array([text])
    original_pool = pa.default_memory_pool()
    _TRACKING_MEMORY_POOLS.append(pool := pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(pool)
    tracemalloc.start()
    try:
        return (
            compute_fn(texts),
            (tracemalloc.get_traced_memory()[1] + pool.max_memory()) / 1e6,
        )
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
