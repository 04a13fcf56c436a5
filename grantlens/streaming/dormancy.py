"""Alerts on the day a grant turns dormant, whether or not anything new arrives for it.

Deliveries are read as a stream.  For every employee the stream keeps the latest known use of
each entitlement.  Employees are dealt into groups, so that arrays of pairs are worked on at once;
a group has a timer for the day on which the first of its uses is old enough.  A newer use moves
the timer.  Timers follow the days seen in the stream, not the wall clock: a tick, a row
with a day and nothing else, tells the stream that the day is over.

State, timers and the alerts already written share one checkpoint, so a restart after a stop
neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grantlens.config import AS_OF, DORMANT_DAYS
from grantlens.functions.dates import DateLike, as_date, day_literal, parse_date
from grantlens.model import DELIVERIES, RAW_SCHEMAS
from grantlens.sources.tables import path_exists, table_path
from grantlens.streaming.jobs import prefer_rocksdb

ALERTS = "employee_id long, entitlement_id long, dormant_on date, last_used_date date"
STATE = "pairs binary"         # rows of PAIR
PAIR = np.dtype([("employee", "i8"), ("entitlement", "i8"), ("day", "i4"), ("used", "i4"), ("dormant", "?")])
NEVER = -2**30                 # earlier than any day
NO_ENTITLEMENT = -2**63        # stands for a missing id, which arrays of numbers cannot hold
GROUPS = 1024                  # fixed, since a checkpoint keeps its state by group
TICKS = "tick date"
LATE = dt.timedelta(days=1)    # rows of the latest day may still arrive in a later file
_DAY_MS = 86_400_000
_EPOCH = dt.date(1970, 1, 1)


def _starts(rows: np.ndarray, *columns: str) -> np.ndarray:
    """Which rows differ from the row before in one of the columns; the first one counts as such."""
    new = np.ones(len(rows), bool)
    new[1:] = np.logical_or.reduce([rows[c][1:] != rows[c][:-1] for c in columns])
    return new


def turning_days(rows: np.ndarray, dormant_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow pairs through their deliveries.

    ``rows`` (``PAIR``) has the uses reported on each day and, for pairs known before, one row
    with the day ``NEVER``.  Returns the days on which pairs turned dormant, each with the use
    known then, and what is known of every pair after its last day.
    """
    rows = rows[np.lexsort((rows["day"], rows["entitlement"], rows["employee"]))]
    lift = np.cumsum(_starts(rows, "employee", "entitlement")) << 32    # a running maximum for each pair
    rows["used"] = np.maximum.accumulate(rows["used"] + lift) - lift
    rows = rows[np.roll(_starts(rows, "employee", "entitlement", "day"), -1)]    # the last of a day knows all its uses
    reported = rows["day"] > NEVER
    rows["dormant"] |= reported & (rows["used"] > NEVER) & (rows["used"] + dormant_days <= rows["day"])

    new_pair, before = _starts(rows, "employee", "entitlement"), np.roll(rows, 1)
    was_dormant = ~new_pair & before["dormant"]
    meanwhile = (~new_pair & ~was_dormant & (before["used"] > NEVER)
                 & (before["used"] + dormant_days < rows["day"]))
    turned = before[meanwhile]
    turned["day"] = turned["used"] + dormant_days
    on_the_day = reported & rows["dormant"] & ~was_dormant & ~meanwhile
    return np.concatenate([turned, rows[on_the_day]]), rows[np.roll(new_pair, -1)]


def _watch(dormant_days: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State of a group of employees: for each of their pairs the latest use known, and whether it is dormant."""
    def watch(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = [np.frombuffer(state.get[0], PAIR)] if state.exists else []
        if not state.hasTimedOut:
            for part in parts:
                rows.append(np.zeros(len(part), PAIR))
                for column in ("employee", "entitlement", "day", "used"):
                    rows[-1][column] = part[column]
        turned, pairs = turning_days(np.concatenate(rows), dormant_days)
        pairs["day"] = pairs["used"] + dormant_days
        waiting = (pairs["used"] > NEVER) & ~pairs["dormant"]
        at = pairs["day"].astype("i8") * _DAY_MS - 1    # time at which the day before is over
        due = waiting & (at < state.getCurrentWatermarkMs())
        found = np.concatenate([turned, pairs[due]])
        pairs["dormant"] |= due
        pairs["day"] = NEVER
        state.update((pairs.tobytes(),))
        if (waiting & ~due).any():
            state.setTimeoutTimestamp(max(int(at[waiting & ~due].min()), state.getCurrentWatermarkMs() + 1))
        if len(found):
            yield pd.DataFrame({column: found[column] for column in ("employee", "entitlement", "day", "used")})

    return watch


def dormancy_alerts(deliveries: DataFrame, ticks: DataFrame, as_of: DateLike = AS_OF,
                    dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """One row per pair and day on which it turned dormant, from two streams.

    Deliveries must come in the order of their days; a row more than a day behind is left out.
    A pair turns dormant on the day its latest known use is ``dormant_days`` old, or on the day
    it is first delivered if that use is older still.  Repeated rows and older uses change
    nothing.
    """
    last_used = parse_date("last_used_date")
    rows = (deliveries.where(F.col("delivered_on") <= day_literal(as_of))
            .select(F.col("employee_id").alias("employee"),
                    F.coalesce("entitlement_id", F.lit(NO_ENTITLEMENT)).alias("entitlement"),
                    F.unix_date("delivered_on").alias("day"),
                    F.coalesce(F.unix_date(parse_date("last_used_date")), F.lit(NEVER)).alias("used"))
            .unionByName(ticks.select(F.unix_date("tick").alias("day")), allowMissingColumns=True)
            .withColumn("at", F.timestamp_seconds(F.col("day") * 86_400))
            .withWatermark("at", f"{LATE.days} day"))
    found = (rows.where(F.col("employee").isNotNull() | F.col("at").isNull())    # ticks have done their work
             .withColumn("group", F.pmod(F.xxhash64("employee"), F.lit(GROUPS))).groupBy("group")
             .applyInPandasWithState(_watch(dormant_days), "employee long, entitlement long, day int, used int", STATE,
                                     "append", GroupStateTimeout.EventTimeTimeout))
    return found.select(F.col("employee").alias("employee_id"),
                        F.nullif("entitlement", F.lit(NO_ENTITLEMENT)).alias("entitlement_id"),
                        F.date_from_unix_date("day").alias("dormant_on"), F.date_from_unix_date("used").alias("last_used_date"))


def start_alerts(spark: SparkSession, source: str, ticks: str, sink: str, checkpoint: str,
                 as_of: DateLike = AS_OF, dormant_days: int = DORMANT_DAYS, available_now: bool = False) -> StreamingQuery:
    """Append alerts to the Parquet table ``sink`` as deliveries and ticks arrive."""
    prefer_rocksdb(spark)
    # A stream takes a single file only as a pattern; this one matches the table's name alone.
    path = re.sub(r"\.parquet$", "[.]parquet", table_path(source, DELIVERIES, spark=spark))
    alerts = dormancy_alerts(spark.readStream.schema(RAW_SCHEMAS[DELIVERIES]).parquet(path),
                             spark.readStream.schema(TICKS).parquet(ticks), as_of, dormant_days)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def end_day(spark: SparkSession, ticks: str, day: DateLike) -> None:
    """Tell the stream that all deliveries up to the end of ``day`` have arrived."""
    spark.createDataFrame([(as_date(day) + LATE,)], TICKS).write.mode("append").parquet(ticks)


def alert_until(spark: SparkSession, source: str, folder: str, as_of: DateLike = AS_OF,
                dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Process all deliveries under ``source``, end the day ``as_of``, and return all alerts so far."""
    ticks, sink, checkpoint = (os.path.join(folder, name) for name in ("ticks", "out", "checkpoint"))
    if not path_exists(spark, ticks):
        end_day(spark, ticks, _EPOCH)    # a stream can only watch a folder that exists
    for ended in (False, True):
        if ended:
            end_day(spark, ticks, as_of)
        start_alerts(spark, source, ticks, sink, checkpoint, as_of, dormant_days, available_now=True).awaitTermination()
    return spark.read.schema(ALERTS).parquet(sink)
