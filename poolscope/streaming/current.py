"""Streaming tables of each pool's latest state, latest depth curve and hourly totals.

Every snapshot covers nearly all pools, so the two latest-value tables are overwritten in each
batch, at about the cost of reading the batch. The hourly table grows, so only changes are upserted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.functions.numbers import or_zero
from poolscope.functions.times import window_start
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, STATE_KEY
from poolscope.operators import ticks
from poolscope.operators.running import running_sums
from poolscope.operators.snapshots import latest_rows_per_key
from poolscope.runtime import materialize, union_all
from poolscope.sources.schemas import TICK_TABLES
from poolscope.sources.store import Transaction
from poolscope.sources.tables import TableSource
from poolscope.streaming.job import VersionedStreamJob, retain, upsert, upserted
from poolscope.venues import ORCA, TIMESTAMP_COL


class PoolStates(VersionedStreamJob):
    """Maintains the latest state of every pool ever seen, ignoring older states that arrive late."""

    TABLE = "pool_states"
    DDL = f"""venue string, pool string, {TIMESTAMP_COL} timestamp_ntz, mint_a string, mint_b string,
        current_tick int, liquidity decimal(38,0), sqrt_price decimal(38,0),
        reserve_a decimal(38,0), reserve_b decimal(38,0)"""

    def rows(self, streams: TableSource) -> DataFrame:
        fields = [
            name for name in StructType.fromDDL(self.DDL).names if name not in STATE_KEY
        ]
        return unified.pool_rows(streams, *fields)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        txn.write(
            self.TABLE, latest_rows_per_key(self.result().unionByName(batch), POOL_KEY)
        )

    def result(self) -> DataFrame:
        return self.store.current(self.TABLE, StructType.fromDDL(self.DDL))


class DepthCurves(VersionedStreamJob):
    """Maintains each pool's depth curve from its latest snapshot that has a tick array.

    The underlying live slots are stored too. This buffers Orca slots until their pool's tick spacing
    is known, and allows a snapshot split across batches to be reassembled.
    """

    TABLE, SLOTS, SPACINGS = "depth_curves", "newest_slots", "tick_spacings"
    DDL = f"""venue string, pool string, tick_index bigint, active_liquidity decimal(38,0),
        {TIMESTAMP_COL} timestamp_ntz"""

    def rows(self, streams: TableSource) -> DataFrame:
        slots = (
            ticks.live_slots(streams[table.name], venue, mark_arrays=True)
            .drop("liquidity_gross", "fee_outside_a", "fee_outside_b")
            .withColumn("venue", F.lit(venue))
            for venue, table in TICK_TABLES.items()
        )
        return union_all(
            [*slots, unified.pool_rows(streams, "tick_spacing", venues=[ORCA])]
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        incoming = materialize(batch, "slots")

        def union_with_stored(table: str, df: DataFrame) -> DataFrame:
            return self.store.current(table, df.schema).unionByName(df)

        slots = union_with_stored(
            self.SLOTS, incoming.filter("array_no IS NOT NULL").drop("tick_spacing")
        )
        spacings = union_with_stored(
            self.SPACINGS,
            incoming.filter("array_no IS NULL").select(*STATE_KEY, "tick_spacing"),
        )
        latest_snapshots = slots.groupBy(*POOL_KEY).agg(
            F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL)
        )
        state_tables = txn.write_all(
            {
                self.SLOTS: slots.join(
                    latest_snapshots, STATE_KEY, "left_semi"
                ).distinct(),
                self.SPACINGS: latest_rows_per_key(spacings, POOL_KEY),
            }
        )
        liquidity_deltas = (
            state_tables[self.SLOTS]
            .join(state_tables[self.SPACINGS].drop(TIMESTAMP_COL), POOL_KEY, "left")
            .withColumn("tick_index", F.coalesce("tick_index", ticks.slot_tick_index()))
            .filter("live AND tick_index IS NOT NULL")
            .groupBy(*STATE_KEY, "tick_index")
            .agg(or_zero(F.sum("liquidity_net")).alias("net"))
        )
        curves = running_sums(liquidity_deltas, STATE_KEY, {"active_liquidity": "net"})
        txn.write(self.TABLE, curves.drop("net"))

    def result(self) -> DataFrame:
        return self.store.current(self.TABLE, StructType.fromDDL(self.DDL))


class HourlyPositionTotals(VersionedStreamJob):
    """Maintains each pool's position counts and liquidity as of its last snapshot in each hour."""

    TABLE, POSITIONS = "hourly_position_totals", "positions"
    KEY = (*POOL_KEY, "hour_start")
    DDL = """venue string, pool string, hour_start timestamp_ntz, snapshots bigint,
        positions bigint, funded bigint, total_liquidity decimal(38,0)"""

    def rows(self, streams: TableSource) -> DataFrame:
        return unified.position_rows(streams, "liquidity")

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        new_rows, existing_rows = retain(txn, self.POSITIONS, batch)
        positive_liquidity = F.when(F.col("liquidity") > 0, F.col("liquidity"))
        totals = {
            "positions": F.count("*"),
            "funded": F.count(positive_liquidity),
            "total_liquidity": or_zero(F.sum(positive_liquidity)),
        }
        has_new_rows = F.bool_or("touched").alias("touched")
        changed_hours = (
            union_all([new_rows.withColumn("touched", F.lit(True)), existing_rows])
            .groupBy(*new_rows.columns)
            .agg(has_new_rows)
            .groupBy(*STATE_KEY)
            .agg(has_new_rows, *(total.alias(name) for name, total in totals.items()))
            .groupBy(
                *POOL_KEY, window_start(TIMESTAMP_COL, hours=1).alias("hour_start")
            )
            .agg(
                has_new_rows,
                F.count("*").alias("snapshots"),
                *(F.max_by(name, TIMESTAMP_COL).alias(name) for name in totals),
            )
            .filter("touched")
        )
        upsert(txn, self.TABLE, changed_hours.drop("touched"), "hour_start")

    def result(self) -> DataFrame:
        return upserted(self.store, self.TABLE, self.DDL, self.KEY)
