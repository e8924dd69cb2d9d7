"""Persistent chat history: the turns currently visible in each conversation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.text import strip
from passagework.operators.chat import calls, event_order, is_clear, with_replies
from passagework.operators.ordered_groups import RangePartitionedGroups
from passagework.operators.relational import (
    salted_lookup_join,
    prefilter_by_keys,
    profile_key_skew,
)
from passagework.search.answerer import Answerer, result_or_error
from passagework.sources.tables import DELETED_COLUMN, IS_STORED_COLUMN, KeyedTable
from passagework.sources.workspace import materialize

_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, content string, sent_at timestamp, event_id bigint"
_CLEAR_SCHEMA = (
    "conv_id bigint, last_clear struct<sent_at: timestamp, event_id: bigint>"
)


class ChatHistory:
    """Stores each turn with its source event, and each conversation's latest clear event.

    This makes applying events idempotent and independent of batching and order: duplicates are
    ignored, late events are inserted in event order, and events before a clear are dropped.
    Each run renumbers and writes only the conversations affected by its events.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._turns = KeyedTable(spark, f"{path}/turns", "conv_id", "turn")
        self._clears = KeyedTable(spark, f"{path}/clears", "conv_id")

    def start_from(self, turns: DataFrame) -> ChatHistory:
        """Seed a new history with turns that predate the event log, keeping their turn numbers."""
        null_event_cols = {
            "sent_at": F.lit(None).cast("timestamp"),
            "event_id": F.lit(None).cast("long"),
        }
        self._turns.load_once(turns.withColumns(null_event_cols))
        return self

    def read(self) -> DataFrame:
        """Return the `conv_id`, `turn`, `role` and `content` of every turn."""
        return self._turns.read().select("conv_id", "turn", "role", "content")

    def record_replies(self, events: DataFrame) -> None:
        """Apply events using the replies or failures already recorded in the event log."""
        replied_df = calls(
            with_replies(events), "conv_id", "sent_at", "message", "answer"
        )
        self._apply(events, replied_df, lambda new_calls: new_calls)

    def answer_messages(self, events: DataFrame, answerer: Answerer) -> None:
        """Apply events, answering each new, uncleared message without conversation history."""

        def add_answers(new_calls: DataFrame) -> DataFrame:
            queries = materialize(new_calls.withColumn("query", strip("message")))
            return answerer.answer(queries, key=["event_id"]).withColumn(
                "answer", result_or_error()
            )

        self._apply(events, calls(events, "conv_id", "sent_at", "message"), add_answers)

    def _apply(
        self,
        events: DataFrame,
        calls_df: DataFrame,
        answer_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        affected_ids = materialize(events.select("conv_id").distinct())
        clears = self._record_clears(events, affected_ids)
        stored_df = prefilter_by_keys(
            self._turns.create(_TURN_SCHEMA).read(), affected_ids, "conv_id"
        )
        skew = profile_key_skew(
            events.select("conv_id").union(stored_df.select("conv_id")), "conv_id"
        )

        def join_last_clear(df: DataFrame, id_col: str) -> DataFrame:
            return salted_lookup_join(df, clears, "conv_id", [id_col], "inner", skew)

        # Turns that predate the log have null event fields, so they sort before every clear.
        is_visible = F.col("last_clear").isNull() | (
            event_order() > F.col("last_clear")
        )
        stored_df = join_last_clear(stored_df, "turn")
        is_logged = F.col("event_id").isNotNull()
        new_calls = calls_df.join(stored_df.where(is_logged), "event_id", "left_anti")
        new_turns = _explode_turns(
            answer_fn(join_last_clear(new_calls, "event_id").where(is_visible))
        )
        logged_turns = (
            stored_df.where(is_visible & is_logged)
            .select(new_turns.columns)
            .union(new_turns)
        )
        numbered_turns = _assign_turn_numbers(
            stored_df.where(is_visible & ~is_logged), logged_turns
        )
        stale_keys = stored_df.where(~is_visible | is_logged).select(self._turns.key)
        deletes = stale_keys.join(numbered_turns, self._turns.key, "left_anti")
        changes = numbered_turns.unionByName(
            deletes.withColumn(DELETED_COLUMN, F.lit(True)), True
        )
        self._turns.merge(changes.withColumn(IS_STORED_COLUMN, F.lit(True)))

    def _record_clears(self, events: DataFrame, affected_ids: DataFrame) -> DataFrame:
        """Upsert and return each affected conversation's `last_clear`, null if never cleared."""
        stored_df = (
            self._clears.create(_CLEAR_SCHEMA)
            .read()
            .join(affected_ids, "conv_id", "left_semi")
        )
        clears = stored_df.union(
            events.select("conv_id", F.when(is_clear(), event_order()))
        )
        previous_version = self._clears.version
        self._clears.merge(
            clears.groupBy("conv_id").agg(F.max("last_clear").alias("last_clear"))
        )
        return self._clears.written_since(previous_version).drop(DELETED_COLUMN)


def _explode_turns(answered_df: DataFrame) -> DataFrame:
    """Unpivot each call into a user turn (untrimmed message) and an assistant turn (answer)."""
    role_cols = [F.col("message").alias("user"), F.col("answer").alias("assistant")]
    return answered_df.unpivot(
        ["conv_id", "sent_at", "event_id"], role_cols, "role", "content"
    )


def _assign_turn_numbers(seed_turns: DataFrame, turns: DataFrame) -> DataFrame:
    """Number `turns` in event order, continuing from each conversation's last seed turn."""
    # A sentinel row with null event fields sorts first, and its weight offsets the running total.
    offsets = seed_turns.groupBy("conv_id").agg((F.max("turn") + 1).alias("weight"))
    weighted_df = turns.withColumns(
        {"weight": F.lit(1), "is_answer": F.col("role") == "assistant"}
    )
    df = weighted_df.unionByName(offsets, allowMissingColumns=True)
    conversations = RangePartitionedGroups.of(
        df, "conv_id", ["sent_at", "event_id", "is_answer"]
    )
    numbered_df = conversations.with_total_before("turn", F.col("weight")).rows()
    return numbered_df.dropna(subset="event_id").drop("weight", "is_answer")
