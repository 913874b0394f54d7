"""Tuning parameters read from the Spark session. They affect how work is partitioned, not the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as hot keys and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.kithgraph.hotKeyRows", 100_000)

# Inputs up to this size on disk are too small to contain a hot key, so skew detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.kithgraph.lightInputBytes", 4 << 20)

# Friend list arrays are split into chunks of about this many ids.
LIST_CHUNK_SIZE = Setting("spark.kithgraph.listPieceSize", 1024)

# Users with more friends than this are popular (high-degree), and pair searches avoid scanning their lists.
POPULAR_FRIEND_COUNT = Setting("spark.kithgraph.popularFriendCount", 32)

# Maximum number of probe users that a task compares against one block of users.
PROBES_PER_TILE = Setting("spark.kithgraph.tileVisitors", 4096)

# Number of users per block when matching users on their popular friends.
SET_BLOCK_SIZE = Setting("spark.kithgraph.setBlockSize", 16_384)

# When the lists exceed LARGE_LISTS_BYTES, an iteration with at most FEW_SENDERS senders reads only their lists.
LARGE_LISTS_BYTES = Setting("spark.kithgraph.largeListsBytes", 256 << 20)
FEW_SENDERS = Setting("spark.kithgraph.fewSenders", 500_000)

# The adjacency matrix is partitioned by user into blocks of about this many links.
BLOCK_LINKS = Setting("spark.kithgraph.blockLinks", 500_000)

# Approximate number of (user, source) pairs that a task holds when counting shortest paths.
SEARCH_CELLS = Setting("spark.kithgraph.searchCells", 4_000_000)

# Approximate number of replicated user rows that a partner search shuffles per batch before freeing disk space.
PROBES_PER_WAVE = Setting("spark.kithgraph.waveVisitors", 8_000_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
