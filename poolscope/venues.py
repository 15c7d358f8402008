"""Names and addresses that identify the two exchanges and what is tracked on them."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import SparkSession

ORCA = "orca"
RAYDIUM = "raydium"
VENUES = (ORCA, RAYDIUM)

# All rows from a single run of a venue share the same value in this column.
TIMESTAMP_COL = "extraction_timestamp"

# The token whose pools are tracked by default.
TRACKED_MINT = "9TrackedMint23456789abcdefghijkmnopqrstuvwxy"

# 32 zero bytes in base58; marks an unused reward.
EMPTY_KEY = "1" * 32

# The program that owns each venue's accounts; jobs can override these defaults.
Programs = Mapping[str, str]
DEFAULT_PROGRAMS: Programs = MappingProxyType(
    {
        ORCA: "orcaProgram23456789abcdefghijkmnopqrstuvwxy",
        RAYDIUM: "raydiumProgram23456789abcdefghijkmnopqrstuv",
    }
)

# Program names as they appear in decoded accounts.
PROGRAM_LABELS = {ORCA: "whirlpool", RAYDIUM: "raydium_amm_v3"}

# Tick slots in one tick array.
SLOTS_PER_ARRAY = {ORCA: 88, RAYDIUM: 60}


def get_tracked_token(spark: SparkSession) -> str:
    """Return the token set in ``spark.poolscope.token``, defaulting to ``TRACKED_MINT``."""
    return spark.conf.get("spark.poolscope.token", TRACKED_MINT)


def get_venue_programs(spark: SparkSession) -> Programs:
    """Return each venue's program ID from ``spark.poolscope.program.{venue}``, or its default."""
    return {
        venue: spark.conf.get(f"spark.poolscope.program.{venue}", program)
        for venue, program in DEFAULT_PROGRAMS.items()
    }
