"""Object-store change notices: deduplication and per-object state.

Notices arrive roughly in publish order, not event order, and a redelivered
message repeats its whole row. Per object, notices apply in order of
``event_time``, then ``generation``, then type (FINALIZE, METADATA_UPDATE,
ARCHIVE, DELETE). The state of an object is kept as two comparable structs:

* ``last``      - the order key of the last notice plus its type;
* ``finalized`` - the highest finalized generation with its size and type.

Both combine with ``greatest``, which is associative and commutative, so the
state can be built in one map-side-combined aggregation and merged with
later batches in any arrival order: a late notice can never overwrite a
newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINALIZE = "OBJECT_FINALIZE"
METADATA_UPDATE = "OBJECT_METADATA_UPDATE"
ARCHIVE = "OBJECT_ARCHIVE"
DELETE = "OBJECT_DELETE"
OBJECT_KEY = ["bucket", "object_name"]
LATE_SECONDS = 7200


def dedupe(notices: DataFrame) -> DataFrame:
    """One row per message id; redelivered copies are identical rows."""
    return notices.dropDuplicates(["message_id"])


def type_order(event_type: Column) -> Column:
    """Apply order of notice types within the same event time and generation."""
    return (F.when(event_type == FINALIZE, 0).when(event_type == METADATA_UPDATE, 1)
            .when(event_type == ARCHIVE, 2).when(event_type == DELETE, 3).otherwise(4))


def state_terms(notices: DataFrame) -> DataFrame:
    """Per notice, the two state structs it contributes."""
    last = F.struct(F.col("event_time").alias("event_time"), F.col("generation").alias("generation"),
                    type_order(F.col("event_type")).alias("type_order"), F.col("event_type").alias("event_type"))
    finalized = F.when(F.col("event_type") == FINALIZE, F.struct(
        F.col("generation").alias("generation"), F.col("event_time").alias("event_time"),
        F.col("object_size").alias("object_size"), F.col("content_type").alias("content_type")))
    return notices.select(*OBJECT_KEY, last.alias("last"), finalized.alias("finalized"))


def reduce_state(terms: DataFrame) -> DataFrame:
    """Combine state structs per object (map-side first, so hot objects stay cheap)."""
    return terms.groupBy(*OBJECT_KEY).agg(F.max("last").alias("last"), F.max("finalized").alias("finalized"))


def merge_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two state tables; the result does not depend on arrival order."""
    return reduce_state(old.select(*OBJECT_KEY, "last", "finalized")
                        .unionByName(new.select(*OBJECT_KEY, "last", "finalized")))


def state_view(state: DataFrame) -> DataFrame:
    """The readable object state table."""
    last_type = F.col("last.event_type")
    state_name = (F.when(last_type.isin(FINALIZE, METADATA_UPDATE), F.lit("live"))
                  .when(last_type == ARCHIVE, F.lit("archived"))
                  .when(last_type == DELETE, F.lit("deleted")))
    return state.select(*OBJECT_KEY, state_name.alias("state"),
                        F.col("finalized.generation").alias("generation"),
                        F.col("finalized.object_size").alias("object_size"),
                        F.col("finalized.content_type").alias("content_type"),
                        F.col("last.event_time").alias("updated_at"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def lag_seconds() -> Column:
    """Delivery lag ``publish_time - event_time`` in seconds."""
    return (F.unix_micros("publish_time") - F.unix_micros("event_time")).cast("double") / 1e6


def on_time(max_seconds: int = LATE_SECONDS) -> Column:
    """True for notices delivered within ``max_seconds`` of the change."""
    return (F.unix_micros("publish_time") - F.unix_micros("event_time")) <= F.lit(max_seconds * 1_000_000)
