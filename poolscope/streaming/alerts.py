"""Alerts that compare each observation with the previous one in event time.

Late observations are inserted in event-time order, which can raise new alerts and retract existing
ones. The alert table therefore does not depend on arrival order.
"""

from abc import abstractmethod
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.functions.prices import in_range
from poolscope.functions.times import epoch_seconds, window_start
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, POSITION_KEY, STATE_KEY
from poolscope.operators.snapshots import history_window
from poolscope.runtime import materialize, run_steps_in_parallel, union_all
from poolscope.sources.store import Transaction
from poolscope.sources.tables import TableSource
from poolscope.streaming.job import (
    VersionedStreamJob,
    by_hour,
    retain,
    upsert,
    upserted,
)
from poolscope.venues import TIMESTAMP_COL

ALERTS_TABLE = "alerts"
OBSERVATIONS_TABLE = "observations"
LATEST_OBSERVATIONS_TABLE = "newest_observations"
NEARBY_HOURS = 2


class TimelineAlerts(VersionedStreamJob):
    """Maintains alerts for time series keyed by ``KEY``.

    In-order rows need only the latest observation per key, which is stored separately. The full
    observation log is partitioned by hour, so a late row reads only the nearby partitions.
    """

    KEY: list[str]
    DDL: str

    def observations(self, batch: DataFrame, txn: Transaction) -> DataFrame:
        """Return the observations derived from ``batch``, which may contain duplicates."""
        return batch

    @abstractmethod
    def assess(self, transitions: DataFrame) -> DataFrame:
        """Add ``raised`` and the alert columns to observations paired with their ``previous`` one."""

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        new_rows = by_hour(txn, OBSERVATIONS_TABLE, self.observations(batch, txn))
        incoming = new_rows.withColumn("first_seen", F.col(TIMESTAMP_COL))
        latest = self.store.current(LATEST_OBSERVATIONS_TABLE, incoming.schema)
        late_rows = (
            new_rows.select(*self.KEY, TIMESTAMP_COL)
            .join(
                latest.select(
                    *self.KEY, "first_seen", F.col(TIMESTAMP_COL).alias("last_seen")
                ),
                self.KEY,
            )
            .filter(F.col(TIMESTAMP_COL) < F.col("last_seen"))
        )
        existing_dfs = [
            latest.drop("first_seen"),
            *self._neighbours(late_rows, new_rows.schema),
        ]

        time_window = history_window(self.KEY)
        transitions = (
            union_all(
                [new_rows, union_all(existing_dfs).withColumn("was_known", F.lit(True))]
            )
            .groupBy(*new_rows.columns)
            .agg((F.count("was_known") == 0).alias("is_new"))
            .withColumn(
                "previous",
                F.lag(F.struct(*new_rows.columns, "is_new")).over(time_window),
            )
            .filter("is_new OR previous.is_new")
        )
        # Always write an existing observation with a new predecessor, to retract any stale alert.
        alert_updates = (
            self.assess(transitions)
            .filter("raised OR NOT is_new")
            .select(self._schema().names)
        )
        state = F.struct(*(name for name in new_rows.columns if name not in self.KEY))
        latest = (
            incoming.unionByName(latest)
            .groupBy(*self.KEY)
            .agg(
                F.max_by(state, TIMESTAMP_COL).alias("state"),
                F.min("first_seen").alias("first_seen"),
            )
            .select(*self.KEY, "state.*", "first_seen")
        )
        run_steps_in_parallel(
            self.spark,
            lambda: upsert(txn, ALERTS_TABLE, alert_updates, TIMESTAMP_COL),
            lambda: txn.write(LATEST_OBSERVATIONS_TABLE, latest),
        )

    def _neighbours(
        self, late_rows: DataFrame, schema: StructType
    ) -> Iterator[DataFrame]:
        """Yield logged observations that include each late row's predecessor and successor.

        The search starts ``NEARBY_HOURS`` to either side and widens only for rows in a gap.
        """
        late_rows, radius_secs = (
            late_rows.withColumnRenamed(TIMESTAMP_COL, "late_at").distinct(),
            3600 * NEARBY_HOURS,
        )
        while hours := late_rows.agg(
            F.collect_set(window_start("late_at", hours=1))
        ).first()[0]:
            all_partitions = self.store.partition_values(OBSERVATIONS_TABLE)
            nearby_partitions = [
                name
                for name, start in zip(
                    all_partitions, map(datetime.fromisoformat, all_partitions)
                )
                if any(
                    abs(start - hour).total_seconds() <= radius_secs for hour in hours
                )
            ]
            rows = self.store.partitions(OBSERVATIONS_TABLE, schema, nearby_partitions)
            yield rows.join(late_rows, self.KEY, "left_semi")
            if nearby_partitions == all_partitions:
                return
            offset_secs = epoch_seconds(TIMESTAMP_COL) - epoch_seconds("late_at")
            has_previous = F.bool_or(offset_secs.between(-radius_secs, 0)) | F.expr(
                "late_at < first_seen"
            )
            is_resolved = has_previous & F.bool_or(offset_secs.between(0, radius_secs))
            grouped = late_rows.join(
                rows.select(*self.KEY, TIMESTAMP_COL), self.KEY, "left"
            ).groupBy(late_rows.columns)
            unresolved = grouped.agg(is_resolved.alias("is_placed")).filter(
                "is_placed IS NOT TRUE"
            )
            late_rows, radius_secs = (
                materialize(unresolved.drop("is_placed"), "late"),
                8 * radius_secs,
            )

    def result(self) -> DataFrame:
        alert_states = upserted(
            self.store, ALERTS_TABLE, self._schema().toDDL(), [*self.KEY, TIMESTAMP_COL]
        )
        return alert_states.filter("raised").drop("raised")

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.DDL}, raised boolean")


class ReserveDropAlerts(TimelineAlerts):
    """Alerts when a pool loses at least half of both reserves between consecutive non-null states."""

    KEY = POOL_KEY
    DDL = f"""venue string, pool string, {TIMESTAMP_COL} timestamp_ntz, previous_timestamp timestamp_ntz,
        reserve_a_before decimal(38,0), reserve_a_after decimal(38,0),
        reserve_b_before decimal(38,0), reserve_b_after decimal(38,0)"""

    def rows(self, streams: TableSource) -> DataFrame:
        return unified.pool_rows(streams, "reserve_a", "reserve_b").dropna()

    def assess(self, transitions: DataFrame) -> DataFrame:
        columns = {
            "previous_timestamp": F.col(f"previous.{TIMESTAMP_COL}"),
            "raised": F.lit(True),
        }
        for reserve in ("reserve_a", "reserve_b"):
            before = F.col(f"previous.{reserve}")
            after = F.col(reserve)
            # Compare the remaining amount with the amount lost, since doubling could overflow.
            is_halved = F.when(
                before > 0, after <= before - F.greatest(after, F.lit(0))
            )
            columns |= {f"{reserve}_before": before, f"{reserve}_after": after}
            columns["raised"] &= is_halved
        return transitions.withColumns(columns)


class RangeExitAlerts(TimelineAlerts):
    """Alerts when the price has left the range of a funded position.

    An observation joins a position to its pool's state from the same snapshot. Both sides of the
    join are retained, so either can arrive first.
    """

    KEY = POSITION_KEY
    DDL = f"""venue string, position_id string, {TIMESTAMP_COL} timestamp_ntz,
        pool string, current_tick int, side string"""

    def rows(self, streams: TableSource) -> DataFrame:
        positions = unified.position_rows(
            streams, "tick_lower", "tick_upper", "liquidity"
        )
        states = unified.pool_rows(streams, "current_tick")
        return union_all(
            [positions.filter("liquidity > 0").drop("liquidity"), states.dropna()]
        )

    def observations(self, batch: DataFrame, txn: Transaction) -> DataFrame:
        new_rows, existing_rows = retain(txn, "positions_and_ticks", batch)
        rows = union_all([new_rows.withColumn("is_fresh", F.lit(True)), existing_rows])
        states = (
            rows.filter("position_id IS NULL")
            .groupBy(*STATE_KEY, "current_tick")
            .agg(F.bool_or("is_fresh").alias("is_fresh_state"))
        )
        side = F.when(
            ~in_range(), F.expr("if(current_tick < tick_lower, 'below', 'above')")
        )
        return (
            rows.filter("position_id IS NOT NULL")
            .drop("current_tick")
            .join(states, STATE_KEY)
            .filter("is_fresh OR is_fresh_state")
            .select(
                *POSITION_KEY, TIMESTAMP_COL, "pool", "current_tick", side.alias("side")
            )
        )

    def assess(self, transitions: DataFrame) -> DataFrame:
        was_in_range = "previous IS NOT NULL AND previous.side IS NULL"
        return transitions.withColumn(
            "raised", F.expr(f"{was_in_range} AND side IS NOT NULL")
        )
