"""Tests for reading uploads of any size, overwritten keys, bounded batches and the manifest.

All malformed file bodies in this module are intentional.
"""

import json
import os
import random
import time
from pathlib import Path

import pytest

from poolscope.plans import manifest, queries
from poolscope.sources import folders
from poolscope.sources.schemas import ORCA_POSITIONS, ORCA_TICKS
from poolscope.sources.tables import RawHistory
from tests.support.compare import collect_sorted_tuples
from tests.support.records import T1, orca_pool, orca_position, orca_slot, orca_ticks
from tests.support.rough_tables import write_table

POSITIONS = ORCA_POSITIONS.name


def key(offset_seconds: int, entity: str = "position", token: str = "Tok") -> str:
    timestamp = f"2025-05-01_10-{offset_seconds // 60:02d}-{offset_seconds % 60:02d}"
    return f"orca/{entity}/{token}_{timestamp}_{entity}s.json"


def write_landing_file(
    folder: Path, name: str, body: str, modified: float | None = None
) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(body.encode())
    if modified:
        os.utime(folder / name, (modified, modified))


def positions(*pubkeys: str, time: str = T1) -> str:
    return json.dumps(
        [orca_position(pubkey, "p", time) for pubkey in pubkeys], indent=1
    )


def collect_pubkeys(history: RawHistory) -> str:
    return "".join(
        pubkey for (pubkey,) in collect_sorted_tuples(history[POSITIONS], "pubkey")
    )


def make_edge_case_bodies(count: int) -> list[str]:
    """Generate JSON arrays with braces, quotes and backslashes in strings; mutate half of them."""
    rng = random.Random(8)

    def make_text() -> str:
        return "".join(rng.choices('{}}"\\[],: é\n', k=rng.randint(0, 12)))

    def make_record() -> dict:
        return {
            "pubkey": make_text(),
            "reward_infos": [{"amount_owed": make_text()}] * rng.randint(0, 3),
        }

    bodies = []
    for i in range(count):
        records = [make_record() for _ in range(rng.randint(0, 9))]
        body = json.dumps(records, indent=rng.choice([None, 1]), ensure_ascii=False)
        pos = rng.randrange(len(body))
        mutations = [
            body[:pos] + x
            for x in ("", body[pos + 1 :], rng.choice('{}",]') + body[pos:])
        ]
        bodies.append(rng.choice(mutations) if i % 2 else f" {body}\r\n")
    empty_objects = "{}, {}, {}"
    separators = ["", ",,", "[", "],[", ", null,", ", 1,", "}{", " x,"]
    bodies += [
        f"[{empty_objects}{separator}{empty_objects}, {{}}]" for separator in separators
    ]
    suffixes = [",]", "]}", "]]", "] []", "", ",", "] x", "]\n\n"]
    bodies += [f"[{empty_objects}{suffix}" for suffix in suffixes]
    return [*bodies, "", " \n", "}", "{}", "[]", "[", "\ufeff[]"]


def expected_pubkeys(body: str) -> list | None:
    try:
        records = json.loads(body)
    except ValueError:
        return None
    if isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    ):
        return [record.get("pubkey") for record in records]
    return None


def test_directory_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    for i in range(1000):
        write_landing_file(tmp_path, f"é {i}", "x" * i, modified=i + 1)
    monkeypatch.setattr(folders, "ENTRIES_AT_ONCE", 400)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *a, **k: calls.append(a[0]) or original_send(*a, **k),
    )
    entries = sorted(folders.walk(spark, str(tmp_path)))
    assert entries == sorted((f"é {n}", n, 1000 * (n + 1)) for n in range(1000))
    assert sum(command.startswith("c\n") for command in calls) < 250
