"""Maintain each conversation's current state from a stream of out-of-order chat events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagework.operators.chat import event_order, is_call, is_clear
from passagework.operators.relational import salted_lookup_join, prefilter_by_keys
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import materialize
from passagework.streaming.batches import MicroBatch, StreamConfig

_EVENT_POSITION_TYPE = "struct<sent_at: timestamp, event_id: bigint>"
_STATE_SCHEMA = (
    f"conv_id bigint, clears bigint, last_clear {_EVENT_POSITION_TYPE}, "
    f"last_call struct<place: {_EVENT_POSITION_TYPE}, message: string>, open_calls bigint, opened_at timestamp"
)


class ConversationStateStore:
    """Stores one small state row per conversation, plus a log of call timestamps.

    A late-arriving clear event removes only the calls that precede it, so call timestamps must be
    retained. They grow without bound in a conversation that is never cleared, so they are stored
    in a table instead of per-key streaming state, and re-read only for newly cleared conversations.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._states = KeyedTable(spark, f"{path}/states", "conv_id")
        self._calls = Table(spark, f"{path}/calls")

    def start(
        self, events_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that applies each `event_id` exactly once, even if late or duplicated."""
        self._states.create(_STATE_SCHEMA)
        self._calls.create("conv_id bigint, sent_at timestamp, event_id bigint")
        projected_df = events_df.select(
            "event_id", "conv_id", "sent_at", "action", "message"
        )
        return stream_config.start(
            projected_df.dropDuplicates(["event_id"]), self._apply
        )

    def read(self) -> DataFrame:
        """Return `clears`, plus `turns`, `opened_at` and `last_message` since the latest clear."""
        return self._states.read().select(
            "conv_id",
            "clears",
            (2 * F.col("open_calls")).alias("turns"),
            "opened_at",
            F.when(F.col("open_calls") > 0, F.col("last_call.message")).alias(
                "last_message"
            ),
        )

    def _apply(self, batch: MicroBatch) -> None:
        new_calls_df = batch.rows.where(is_call()).select(
            "conv_id", "sent_at", "event_id"
        )
        # Update the states first, since they need the call log as it was before this batch.
        if not batch.is_in(self._states):
            updated_states_df = materialize(self._advance(batch.rows))
            self._states.merge(
                self._count_open_calls(updated_states_df, new_calls_df), **batch.stamp
            )
        batch.append_once(self._calls, new_calls_df)

    def _advance(self, events_df: DataFrame) -> DataFrame:
        """Return the affected states with their clear count, last clear and last call updated.

        States whose last clear changed are flagged `cleared` and have their open calls reset.
        """
        call_struct = F.struct(event_order().alias("place"), "message")
        batch_summary_df = events_df.groupBy("conv_id").agg(
            F.count_if(is_clear()).alias("new_clears"),
            F.max(F.when(is_clear(), event_order())).alias("new_clear"),
            F.max(F.when(is_call(), call_struct)).alias("new_call"),
        )
        last_clear = F.greatest("last_clear", "new_clear")
        has_new_clear = ~last_clear.eqNullSafe(F.col("last_clear"))
        current_states_df = prefilter_by_keys(self._states.read(), events_df, "conv_id")
        return batch_summary_df.join(current_states_df, "conv_id", "left").select(
            "conv_id",
            (F.zeroifnull("clears") + F.col("new_clears")).alias("clears"),
            last_clear.alias("last_clear"),
            F.greatest("last_call", "new_call").alias("last_call"),
            *(
                F.when(~has_new_clear, F.col(name)).alias(name)
                for name in ("open_calls", "opened_at")
            ),
            has_new_clear.alias("cleared"),
        )

    def _count_open_calls(
        self, updated_states_df: DataFrame, new_calls_df: DataFrame
    ) -> DataFrame:
        cleared_df = updated_states_df.where("cleared")
        earliest_clear_micros = cleared_df.agg(
            F.unix_micros(F.min("last_clear.sent_at"))
        ).first()[0]
        cutoff = F.timestamp_micros(F.lit(earliest_clear_micros))
        recent_calls_df = self._calls.read().where(F.col("sent_at") >= cutoff)
        logged_calls_df = prefilter_by_keys(recent_calls_df, cleared_df, "conv_id")
        calls_df = new_calls_df.withColumn("is_new", F.lit(True)).unionByName(
            logged_calls_df.withColumn("is_new", F.lit(False))
        )
        last_clears_df = updated_states_df.select("conv_id", "last_clear", "cleared")
        added_calls_df = (
            salted_lookup_join(
                calls_df, last_clears_df, "conv_id", ["event_id"], "inner"
            )
            .where(F.col("is_new") | F.col("cleared"))
            .where(F.col("last_clear").isNull() | (event_order() > F.col("last_clear")))
            .groupBy("conv_id")
            .agg(F.count("*").alias("added"), F.min("sent_at").alias("first_added"))
        )
        updated_columns = {
            "open_calls": F.zeroifnull("open_calls") + F.zeroifnull("added"),
            "opened_at": F.least("opened_at", "first_added"),
        }
        joined_df = updated_states_df.join(added_calls_df, "conv_id", "left")
        return joined_df.withColumns(updated_columns).drop(
            "cleared", "added", "first_added"
        )
