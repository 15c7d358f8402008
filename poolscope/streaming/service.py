"""Unattended hourly service that turns a stream of account dumps into fully validated marts."""

from collections.abc import Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.functions.object_keys import run_stamp
from poolscope.operators.accounts import inspect_accounts
from poolscope.plans.load import load_runs
from poolscope.plans.snapshot import run_snapshot
from poolscope.runtime import in_parallel, materialize
from poolscope.sources.landing import Landing
from poolscope.sources.tables import ARRIVALS_TABLE, RawHistory, TableSource
from poolscope.streaming.job import StreamJob
from poolscope.streaming.refresh import MartRefresher
from poolscope.venues import TIMESTAMP_COL, get_venue_programs, get_tracked_token


class HourlyService(StreamJob):
    """Snapshots, loads and announces each dump, and rebuilds all models once both venues have new data.

    A dump of ``accounts`` must arrive complete, and after its vaults are in the ``token_accounts`` of
    ``dumps``. Stages share state only through ``landing``, ``history`` and ``marts`` under ``target``.
    Each recovers its progress from there, so a restart neither skips nor repeats work.

    Consecutive dumps from different venues in a batch are snapshotted concurrently and loaded in
    one commit. They still finish, and are announced, in timestamp order.
    """

    def __init__(
        self, spark: SparkSession, target: str, dumps: TableSource, expire: bool = False
    ):
        super().__init__(spark, target)
        self.dumps = dumps
        self.token = get_tracked_token(spark)
        self.programs = get_venue_programs(spark)
        self.landing = Landing(spark, f"{self.store.root}/landing")
        self.history = RawHistory(spark, f"{self.store.root}/history")
        self.gate = MartRefresher(
            spark, target, self.history, stop_on_failure=True, views=True, expire=expire
        )

    def rows(self, streams: TableSource) -> DataFrame:
        accounts = streams["accounts"]
        venue = F.coalesce(
            *(F.when(F.col("owner") == p, v) for v, p in self.programs.items())
        )
        valid_accounts = inspect_accounts(accounts, self.programs).filter(
            "reason IS NULL"
        )
        return valid_accounts.select(*accounts.columns, venue.alias("venue"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        accounts = materialize(batch, "dumps", partition_by=["venue", TIMESTAMP_COL])
        incoming = accounts.select(
            TIMESTAMP_COL, "venue", run_stamp(F.col(TIMESTAMP_COL)).alias("stamp")
        ).distinct()
        completed = self.landing.current_runs().filter(F.col("token") == self.token)
        pending = (
            incoming.join(completed, ["venue", "stamp"], "left_anti")
            .select(TIMESTAMP_COL, "venue")
            .collect()
        )
        if len(pending) < incoming.count():
            self._load_and_refresh(batch_id)
        for timestamps in _batch_dumps_one_per_venue(sorted(pending)):
            self._snapshot(accounts, timestamps)
            self._load_and_refresh(batch_id)

    def result(self) -> DataFrame:
        return self.gate.table_log()

    def _snapshot(self, accounts: DataFrame, timestamps: dict[str, str]) -> None:
        """Snapshot each venue's dump at its timestamp. A run commits only after the previous one."""
        futures = {venue: Future() for venue in timestamps}
        wait_callbacks = dict(
            zip(timestamps, [None, *(future.result for future in futures.values())])
        )

        def snapshot_venue(venue: str) -> None:
            matches_timestamp = F.col(TIMESTAMP_COL) == timestamps[venue]
            dump = {
                "accounts": accounts.filter(
                    (F.col("venue") == venue) & matches_timestamp
                ).drop("venue"),
                "token_accounts": self.dumps["token_accounts"].filter(
                    matches_timestamp
                ),
            }
            wait_for_previous = wait_callbacks[venue]
            run_snapshot(
                dump,
                venue,
                self.token,
                self.landing,
                self.programs,
                await_turn=wait_for_previous,
            )

        def snapshot_and_notify(venue: str) -> None:
            try:
                futures[venue].set_result(snapshot_venue(venue))
            finally:
                # If this run failed, cancelling its future also fails the run waiting on it.
                futures[venue].cancel()

        in_parallel(self.spark, snapshot_and_notify, timestamps)

    def _load_and_refresh(self, batch_id: int) -> None:
        load_runs(self.landing, self.history)
        self.gate.process(self.history[ARRIVALS_TABLE], batch_id)


def _batch_dumps_one_per_venue(
    dumps: Iterable[tuple[str, str]],
) -> list[dict[str, str]]:
    """Group consecutive ``(timestamp, venue)`` pairs into ``{venue: timestamp}`` batches, in order.

    Runs of the same venue share directories, so they must not be written concurrently.
    """
    groups = []
    for timestamp, venue in dumps:
        if not groups or venue in groups[-1]:
            groups.append({})
        groups[-1][venue] = timestamp
    return groups
