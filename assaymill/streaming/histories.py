"""Stateful jobs whose output for a sample depends on its full message history.

Keyed state stores each sample's distinct events and re-emits them whenever the sample receives a message, so the
cost of a micro-batch depends on the samples in it, not on how long the stream has run. State size is capped per
sample. Samples over the cap overflow to the ``crowded_events`` table, where they can be read in parallel.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from assaymill.functions.columns import named
from assaymill.operators.joins import Lookup, shuffle_join
from assaymill.operators.ranking import top_rows
from assaymill.sources.tables import stream_table
from assaymill.sources.workspace import checkpoint_with_metrics
from assaymill.streaming.job import StreamJob
from assaymill.study import REGISTRATIONS, RUN_STATUSES, has_status

# Sample ids that differ only in this many low bits share a state bucket, and therefore a single Python call.
_STATE_BUCKET_BITS = 5
# Events are passed to Python as JSON because pandas would lose precision on nullable integers.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_event_history(
    events: DataFrame, max_events: int, num_partitions: int
) -> DataFrame:
    """Emit the history of each sample in the micro-batch as JSON ``event`` rows with an ``is_new`` flag.

    Once a sample exceeds ``max_events``, its events are no longer kept in state and are flagged ``is_crowded``.
    ``num_partitions`` should match the state store. Other values give the same rows but add a second shuffle.
    """

    def to_pandas(
        histories: dict[int, dict[str, bool]], is_overflow: bool
    ) -> pd.DataFrame:
        rows = [
            (sample, *event, is_overflow)
            for sample, history in histories.items()
            for event in history.items()
        ]
        return pd.DataFrame(
            rows, columns=["sample_id", "event", "is_new", "is_crowded"]
        )

    def update_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sample_ids, stored_events, overflow_ids = (
            state.get if state.exists else ((), (), ())
        )
        histories = defaultdict(dict)
        overflow_ids = set(overflow_ids)
        updated_ids = set()
        for sample, event in zip(sample_ids, stored_events):
            histories[sample][event] = False
        for batch in batches:
            for sample, event in zip(batch["sample_id"].tolist(), batch["event"]):
                histories[sample].setdefault(event, True)
                updated_ids.add(sample)
            overflow_ids.update(
                sample
                for sample, history in histories.items()
                if len(history) > max_events
            )
            if evicted_ids := overflow_ids & histories.keys():
                yield to_pandas(
                    {sample: histories.pop(sample) for sample in evicted_ids},
                    is_overflow=True,
                )
        if retained_ids := updated_ids - overflow_ids:
            yield to_pandas(
                {sample: histories[sample] for sample in retained_ids},
                is_overflow=False,
            )
        sample_ids = [sample for sample, history in histories.items() for _ in history]
        state.update(
            (
                sample_ids,
                [event for history in histories.values() for event in history],
                sorted(overflow_ids),
            )
        )

    bucket = F.shiftright("sample_id", _STATE_BUCKET_BITS)
    event_json = F.to_json(F.struct("*"), _JSON)
    # Repartition before serializing, since typed columns are smaller to shuffle than JSON.
    partitioned = events.repartition(num_partitions, bucket)
    grouped = partitioned.select(
        bucket.alias("shelf"), "sample_id", event_json.alias("event")
    ).groupBy("shelf")
    return grouped.applyInPandasWithState(
        update_state,
        "sample_id bigint, event string, is_new boolean, is_crowded boolean",
        "owners array<bigint>, events array<string>, crowded array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


class SampleHistoryJob(StreamJob):
    """Base class for jobs that process the full event history of every sample in a micro-batch."""

    event_schema: str
    most_remembered = 64

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.crowded = self.table("crowded_events", self.event_schema)

    @abstractmethod
    def counted(self, messages: DataFrame) -> DataFrame:
        """Filter messages to the relevant events. Each must have a sample id and the ``event_schema`` columns."""

    @abstractmethod
    def update(self, events: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables. ``is_new`` flags the events added by this micro-batch."""

    def transform(self, messages: DataFrame) -> DataFrame:
        events = self.counted(messages).select(*self.crowded.columns)
        return with_event_history(events, self.most_remembered, self.state_partitions())

    def store(self, batch_df: DataFrame, version: int) -> None:
        parsed = batch_df.withColumn(
            "event", F.from_json("event", self.event_schema, _JSON)
        )
        events, metrics = checkpoint_with_metrics(
            parsed.select("event.*", "is_new", "is_crowded"), crowded="any(is_crowded)"
        )
        if metrics["crowded"]:
            overflow_events = events.where("is_crowded")
            self.crowded.append(overflow_events, version)
            previous_events = self.crowded.rows_for(
                overflow_events, ["sample_id"], version - 1
            )
            events = events.unionByName(
                previous_events.selectExpr("*", "false AS is_new", "true AS is_crowded")
            )
        self.update(events.drop("is_crowded"), version)


class SampleVerdictJob(SampleHistoryJob):
    """Maintains ``current`` by upserting the ``judge`` output for each sample's history. Rows are never deleted."""

    current_schema: str

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.current = self.table("current", self.current_schema, ["sample_id"])

    @abstractmethod
    def judge(self, events: DataFrame) -> DataFrame:
        """Reduce each sample's full event history to at most one row."""

    def update(self, events: DataFrame, version: int) -> None:
        self.current.upsert(self.judge(events), version)


class RunTurnaround(SampleVerdictJob):
    """Tracks each run from its first Running status to the first outcome at or after it, in any arrival order."""

    event_schema = "sample_id bigint, reported_at timestamp_ntz, message_id bigint, sample_status string"
    current_schema = "sample_id bigint, started_at timestamp_ntz, outcome string, turnaround_seconds bigint"

    def counted(self, messages: DataFrame) -> DataFrame:
        return messages.where(has_status(*RUN_STATUSES)).dropna(
            subset=["sample_id", "reported_at"]
        )

    def judge(self, events: DataFrame) -> DataFrame:
        is_start = has_status("Running")
        starts = (
            events.where(is_start)
            .groupBy("sample_id")
            .agg(*named(started_at="min(reported_at)"))
        )
        is_end = f"NOT {is_start} AND reported_at >= started_at"
        first_end = named(
            ending=f"min(struct(reported_at, message_id, sample_status)) FILTER (WHERE {is_end})"
        )
        runs = (
            Lookup(starts, ["sample_id"])
            .join(events)
            .groupBy("sample_id", "started_at")
            .agg(*first_end)
        )
        return runs.selectExpr(
            "sample_id",
            "started_at",
            "coalesce(ending.sample_status, 'Running') AS outcome",
            "(ending.reported_at - started_at) DIV INTERVAL 1 SECOND AS turnaround_seconds",
        )


class RegistrationConflicts(SampleVerdictJob):
    """Detects samples with conflicting registrations and records when the second version first arrived."""

    event_schema = f"{REGISTRATIONS.schema}, received_at timestamp_ntz"
    current_schema = (
        "sample_id bigint, versions bigint, subjects bigint, conflict_at timestamp_ntz"
    )

    def counted(self, messages: DataFrame) -> DataFrame:
        return messages.where(REGISTRATIONS.is_identified)

    def judge(self, events: DataFrame) -> DataFrame:
        versions = events.groupBy(*REGISTRATIONS.columns).agg(
            *named(conflict_at="min(received_at)")
        )
        counts = versions.groupBy("sample_id").agg(
            *named(versions="count(*)", subjects="count(DISTINCT subject_id)")
        )
        first_two = top_rows(
            versions.select("sample_id", "conflict_at"),
            ["conflict_at"],
            2,
            by=["sample_id"],
        )
        return shuffle_join(
            counts.where("versions > 1"), first_two.where("position = 2"), ["sample_id"]
        )


def stream_run_turnaround(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Follow the result feed, and return each run's outcome and turnaround time, or that it is still open."""
    job = RunTurnaround(spark, output)
    job.drain(stream_table(spark, tables, "result_feed"))
    return job.current.read()


def stream_registration_conflicts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the one-to-one check on the registration feed and return the samples with conflicting registrations."""
    job = RegistrationConflicts(spark, output)
    job.drain(stream_table(spark, tables, "registration_feed"))
    return job.current.read()
