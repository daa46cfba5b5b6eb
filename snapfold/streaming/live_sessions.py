"""Streaming purchase sessions that late-arriving purchases can extend or merge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, sequence

from snapfold.functions.times import instant, period_number
from snapfold.operators.joins import null_safe_join
from snapfold.operators.ordered import GroupOrdering
from snapfold.operators.runs import sessionize
from snapfold.session import cached, run_concurrently
from snapfold.sinks.merges import insert_new
from snapfold.streaming.live import LiveTable

_SLOT_KEY = ("customer_id", "slot")


class CustomerSessions(LiveTable):
    """Sessionizes each customer's purchases, splitting on gaps longer than ``gap_seconds``.

    Spark's session windows need a watermark to update, so sessions are recomputed here instead.
    Time is divided into slots of ``gap_seconds``. A purchase can only affect sessions in its own
    slot and the two adjacent ones, so only those are recomputed, however many the customer has.
    Side tables store the purchases and map each slot to its session; sessions never share a slot.
    """

    name = "sessions"
    reads = ("customer_id", "order_id", "created_at")
    key = ("customer_id", "session_start")

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 1_800):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._purchases = self.side_table("purchases", bucket_by=_SLOT_KEY)
        self._slots = self.side_table("slots", _SLOT_KEY, bucket_by=_SLOT_KEY)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        created_time = instant("created_at").alias("created_time")
        purchases = snapshots.select("customer_id", "order_id", created_time).dropna()
        return purchases.select("*", self._slot("created_time"))

    def apply(self, batch: DataFrame, increment: int) -> None:
        inserted = insert_new(self._purchases, increment, batch)
        if self.table.is_empty(before=increment):
            self._regroup(increment, inserted)
            return
        nearby_slots = explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
        matches = self._slots.lookup(
            inserted.select("customer_id", nearby_slots), before=increment
        )
        with cached(matches.drop("slot").distinct()) as affected:
            slots = self._slots_of(affected).select(*_SLOT_KEY)
            with cached(
                inserted.unionByName(self._purchases.lookup(slots, increment))
            ) as purchases:
                self._regroup(increment, purchases, affected)

    def _regroup(
        self, increment: int, purchases: DataFrame, affected: DataFrame | None = None
    ) -> None:
        """Sessionize ``purchases`` and write the result, replacing the ``affected`` sessions."""
        with cached(self._sessions(purchases)) as sessions:
            stale = (
                None
                if affected is None
                else null_safe_join(affected, sessions, self.key, "anti")
            )
            run_concurrently(
                self.spark,
                lambda: self.table.write(increment, sessions, stale),
                lambda: self._slots.write(increment, self._slots_of(sessions)),
            )

    def _sessions(self, purchases: DataFrame) -> DataFrame:
        ordering = GroupOrdering(
            purchases, ["customer_id"], ["created_time", "order_id"]
        )
        return (
            sessionize(purchases, ordering, self._gap_seconds)
            .groupBy(*self.key)
            .agg(
                F.max("created_time").alias("session_end"),
                count_distinct("order_id").alias("order_count"),
            )
        )

    def _slots_of(self, sessions: DataFrame) -> DataFrame:
        slots = sequence(self._slot("session_start"), self._slot("session_end"))
        return sessions.select(*self.key, "session_end", explode(slots).alias("slot"))

    def _slot(self, time_col: str) -> Column:
        return period_number(time_col, self._gap_seconds).alias("slot")
