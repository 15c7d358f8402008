"""Rebuild the marts whenever both venues have announced an unconsumed snapshot."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from poolscope.functions.times import epoch_seconds
from poolscope.models.refresh import TABLE_REPORT, TABLE_REPORT_DDL, build_models
from poolscope.models.serving import expire_model_versions, register_tables
from poolscope.models.summaries import SummarizedTables, plan_summary_writes
from poolscope.runtime import literal_frame, run_steps_in_parallel, union_all
from poolscope.sources.logs import LogTable
from poolscope.sources.schemas import RAW_TABLES
from poolscope.sources.store import Store, Transaction
from poolscope.sources.tables import ARRIVALS_TABLE, RawHistory, TableSource
from poolscope.streaming.job import StreamJob
from poolscope.venues import TIMESTAMP_COL, VENUES

ANNOUNCEMENT_LOG = LogTable(
    "announcements", f"venue string, {TIMESTAMP_COL} string, place array<bigint>"
)
REFRESH_LOG = LogTable(
    "refresh_log",
    """refresh_no int, event_id bigint, orca_snapshot timestamp_ntz, orca_pools bigint,
    raydium_snapshot timestamp_ntz, raydium_pools bigint""",
)
TABLE_LOG = LogTable(
    "table_log",
    f"""refresh_no int, orca_snapshot timestamp_ntz, raydium_snapshot timestamp_ntz,
    {TABLE_REPORT_DDL}""",
)
MAX_CONCURRENT_REFRESHES = 6

# An announcement's stream offset: batch ID, arrival time in microseconds, and event ID.
type Place = list[int]


class Cursor(NamedTuple):
    """A venue's last consumed announcement and its latest announced snapshot."""

    place: Place
    snapshot: str
    newest: str


class Refresh(NamedTuple):
    """A refresh's 1-based sequence number and the venue cursors after it completes."""

    number: int
    cursors: dict[str, Cursor]

    @property
    def place(self) -> Place:
        """The offset of the announcement that triggers this refresh."""
        return max((cursor.place for cursor in self.cursors.values()), default=[])


class MartRefresher(StreamJob):
    """Consumes ``snapshot_arrivals`` to rebuild and validate the models of ``raw`` in ``target/marts``.

    A refresh atomically commits its tables, 78 check results, log entries and both venues' cursors,
    so readers never see a partial refresh and a restart neither skips nor repeats one. See
    ``build_models`` for ``stop_on_failure`` and ``views``. With ``expire``, each refresh first
    expires the versions superseded by the previous refresh, which no query is reading by then.

    A refresh reads only the latest snapshots. A ``RawHistory`` provides summaries of older ones.
    For plain tables the job summarizes each snapshot once itself, so a snapshot's rows must be
    complete by the time it is announced.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        raw: TableSource,
        stop_on_failure: bool = False,
        views: bool = False,
        expire: bool = False,
    ):
        super().__init__(spark, target)
        self.raw, self.expire = raw, expire
        self.options = {"stop_on_failure": stop_on_failure, "views": views}
        self.marts = Store(spark, f"{self.store.root}/marts")
        self.summaries = raw if isinstance(raw, RawHistory) else self.store

    def rows(self, streams: TableSource) -> DataFrame:
        return streams[ARRIVALS_TABLE]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Record announcements, ignoring duplicates, and run any pending refreshes."""
        self._record(batch, batch_id)
        announcements = ANNOUNCEMENT_LOG.read(self.store)
        # Build a backlog of refreshes concurrently, but commit them in order.
        for refreshes in batched(self._due(announcements), MAX_CONCURRENT_REFRESHES):
            if self.expire:
                expire_model_versions(self.marts)
            txns = [self.marts.begin(i) for i in range(len(refreshes))]
            builds = (
                partial(self._build, announcements, *args)
                for args in zip(txns, refreshes)
            )
            run_steps_in_parallel(self.spark, *builds)
            for txn in txns:
                txn.commit()
            register_tables(self.marts)

    def cursors(self) -> DataFrame:
        """Return each venue's last consumed announcement."""
        consumed = [
            {"venue": venue, TIMESTAMP_COL: cursor.snapshot, "place": cursor.place}
            for venue, cursor in self._last_refresh().cursors.items()
        ]
        return literal_frame(self.spark, consumed, ANNOUNCEMENT_LOG.ddl)

    def result(self) -> DataFrame:
        return REFRESH_LOG.read(self.marts)

    def table_log(self) -> DataFrame:
        """Return each refresh's raw table and model statuses, with the latest announced snapshots."""
        other_columns = "* EXCEPT (refresh_no, table_name)"
        return TABLE_LOG.read(self.marts).selectExpr(
            "refresh_no", "table_name", other_columns
        )

    def _last_refresh(self) -> Refresh:
        number, cursors = self.marts.last_commit().notes.get("refresh", (0, {}))
        return Refresh(
            number, {venue: Cursor(*cursor) for venue, cursor in cursors.items()}
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Store the first announcement of each snapshot, and summarize the snapshot if needed."""
        arrival_micros = (epoch_seconds("arrived_at") * 1_000_000).cast("bigint")
        offset = F.array(F.lit(batch_id), arrival_micros, "event_id")
        # One row per new snapshot.
        new_snapshots = (
            batch.filter(
                F.col("venue").isin(*VENUES) & F.col(TIMESTAMP_COL).isNotNull()
            )
            .groupBy("venue", TIMESTAMP_COL)
            .agg(F.min(offset).alias("place"))
            .join(
                ANNOUNCEMENT_LOG.read(self.store), ["venue", TIMESTAMP_COL], "left_anti"
            )
            .collect()
        )
        if not new_snapshots:
            return
        log_entries = literal_frame(
            self.spark, [row.asDict() for row in new_snapshots], ANNOUNCEMENT_LOG.ddl
        )
        with self.store.writing() as txn:
            rows_by_table = (
                self._rows_of(new_snapshots) if self.summaries is self.store else {}
            )
            append_to_log = partial(ANNOUNCEMENT_LOG.add, txn, log_entries)
            run_steps_in_parallel(
                self.spark, append_to_log, *plan_summary_writes(txn, rows_by_table)
            )

    def _rows_of(self, snapshots: Sequence[Row]) -> dict[str, DataFrame]:
        timestamps = {
            venue: [row[TIMESTAMP_COL] for row in snapshots if row.venue == venue]
            for venue in VENUES
        }
        return {
            name: self.raw[name].filter(
                F.col(TIMESTAMP_COL).isin(timestamps[table.venue])
            )
            for name, table in RAW_TABLES.items()
            if timestamps[table.venue]
        }

    def _due(self, announcements: DataFrame) -> Iterator[Refresh]:
        """Yield the refreshes triggered by unconsumed announcements, in order."""
        number, cursors = last_refresh = self._last_refresh()
        pending_venues = set(VENUES)
        unconsumed = announcements.filter(
            F.col("place") > _bigint_array_literal(last_refresh.place)
        )
        for venue, snapshot, offset in unconsumed.orderBy("place").toLocalIterator():
            latest_snapshot = (
                max(snapshot, cursors[venue].newest) if venue in cursors else snapshot
            )
            cursors = cursors | {venue: Cursor(offset, snapshot, latest_snapshot)}
            pending_venues.discard(venue)
            if not pending_venues:
                number, pending_venues = number + 1, set(VENUES)
                yield Refresh(number, cursors)

    def _build(
        self, announcements: DataFrame, txn: Transaction, refresh: Refresh
    ) -> None:
        """Write one refresh's models, its refresh and table log entries, and its cursors."""
        consumed = announcements.filter(
            F.col("place") <= _bigint_array_literal(refresh.place)
        )
        source_tables = SummarizedTables(self.raw, self.summaries, only=consumed)
        marts = build_models(source_tables, txn, **self.options)
        pools = union_all(
            marts[f"{venue}_pools_metadata"].selectExpr(
                f"{TIMESTAMP_COL} AS {venue}_time", f"pool_address AS {venue}_pool"
            )
            for venue in VENUES
        )
        log_entry = pools.distinct().selectExpr(
            f"{refresh.number} AS refresh_no",
            f"{refresh.place[-1]}L AS event_id",
            *(f"max({venue}_time) AS {venue}_snapshot" for venue in VENUES),
            *(f"count({venue}_pool) AS {venue}_pools" for venue in VENUES),
        )
        audit_columns = {
            f"{venue}_snapshot": F.lit(cursor.newest).try_cast("timestamp_ntz")
            for venue, cursor in refresh.cursors.items()
        }
        audit_columns["refresh_no"] = F.lit(refresh.number)
        run_steps_in_parallel(
            self.spark,
            partial(REFRESH_LOG.add, txn, log_entry),
            partial(TABLE_LOG.add, txn, marts[TABLE_REPORT].withColumns(audit_columns)),
        )
        txn.notes["refresh"] = refresh


def _bigint_array_literal(offset: Place) -> Column:
    return F.expr(f"CAST(array({', '.join(map(str, offset))}) AS array<bigint>)")
