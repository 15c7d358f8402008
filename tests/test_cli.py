"""Tests for the command-line interface."""

import pytest

from poolscope import cli
from poolscope.sources.store import Store
from tests.support.compare import collect_sorted_tuples
from tests.support.records import T1, orca_pool
from tests.support.rough_tables import write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_every_job_is_listed_with_a_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * (len(cli.BATCH_JOBS) + len(cli.STREAM_JOBS))
    assert "run refresh_marts" in lines and "stream ingest" in lines


def test_batch_job_persists_tables_and_writes_output(spark, rough_dir, tmp_path):
    path_args = [
        "--source",
        rough_dir,
        "--target",
        f"{tmp_path}/marts",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "orca_pools_tokens_amount", *path_args])
    stored_df = Store(spark, tmp_path / "marts").current("orca_pools_tokens_amount")
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"))
        == collect_sorted_tuples(stored_df)
        != []
    )


def test_streaming_job_processes_available_data_and_prints_result(tmp_path, capsys):
    write_table(tmp_path, "orca_pools_raw", [orca_pool("somePool", T1)], part="1")
    write_table(tmp_path, "raydium_pools_raw", [], part="1")
    cli.main(
        [
            "stream",
            "pool-states",
            "--source",
            str(tmp_path),
            "--target",
            f"{tmp_path}/job",
        ]
    )
    assert "somePool" in capsys.readouterr().out


def test_rejects_target_when_job_persists_no_tables(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "price_candles", "--source", "anywhere", "--target", "somewhere"]
        )
    assert "keeps no tables" in capsys.readouterr().err


def test_superseded_versions_are_listed_but_not_deleted(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        with store.writing() as version:
            version.write("numbers", spark.range(1))
    cli.main(["superseded", "--source", store.root, "--output", f"{tmp_path}/out"])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        ("numbers", store.path("numbers", 1))
    ]
    assert (tmp_path / "store/numbers/version=1").exists()
