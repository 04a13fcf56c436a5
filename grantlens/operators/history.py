"""Access over time, from assignment rows as they were delivered.

A delivery reports grants and last uses known on its day.  Deliveries can be sent twice
and rows can come late, so everything here rests on the earliest delivery of a fact and
the latest use known by a day; neither changes when a row is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from grantlens.config import DORMANT_DAYS, EXEMPT_DEPARTMENTS
from grantlens.model import ACTIVE, LEAVER, MOVER, AccessTables
from grantlens.operators.audits import mover_condition

BUCKET_DAYS = 30
PAIR = ["employee_id", "entitlement_id"]


def employee_access_history(t: AccessTables, deliveries: DataFrame) -> DataFrame:
    """Each grant and each reported last use as a dated event, with the first delivery that
    told of it.  ``after_leave`` marks uses after a leaver's leave date.  Rows without
    employee, entitlement or application drop out.  Sorted by employee and date."""
    def event(name: str, day: str) -> Column:
        return F.struct(F.lit(name).alias("event"), F.col(day).alias("event_date"))

    events = (deliveries
              .select(*PAIR, "delivered_on",
                      F.inline(F.array(event("granted", "granted_date"), event("used", "last_used_date"))))
              .where("event_date is not null")
              .groupBy(*PAIR, "event", "event_date").agg(F.min("delivered_on").alias("first_delivered_on")))
    late_use = (F.col("event") == "used") & (F.col("status") == LEAVER) & (F.col("event_date") > F.col("leave_date"))
    return (events.join(t.catalog().select("entitlement_id", "app_name", "entitlement_name"), "entitlement_id")
            .join(t.employees.select("employee_id", "status", "leave_date"), "employee_id")
            .select("employee_id", "status", "event_date", "event", "entitlement_id", "app_name",
                    "entitlement_name", "first_delivered_on",
                    F.coalesce(late_use, F.lit(False)).alias("after_leave"))
            .orderBy("employee_id", "event_date"))


def access_risk_trend(employees: DataFrame, deliveries: DataFrame, dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Held pairs, dormant pairs and leavers with access as known on each delivery day.

    No day looks back at all earlier rows.  Every pair and every leaver instead states on
    which days it starts or stops counting; these changes are summed per day, and running
    totals over the days give the three columns.  Only that last step runs in one task, on
    one row per calendar day.
    """
    history = Window.partitionBy(*PAIR).orderBy("delivered_on")
    known = (deliveries.groupBy(*PAIR, "delivered_on").agg(F.max("last_used_date").alias("last_used_date"))
             .select(*PAIR, "delivered_on",
                     F.max("last_used_date").over(history).alias("last_used_date"),
                     F.lead("delivered_on").over(history).alias("next"),
                     (F.row_number().over(history) == 1).cast("int").alias("is_new")))
    # Between two deliveries of a pair its last use stands, and it turns dormant when that
    # use is old enough, if the next delivery does not come first.
    turns = F.greatest("delivered_on", F.date_add("last_used_date", dormant_days))
    dormant = F.col("last_used_date").isNotNull() & (F.col("next").isNull() | (turns < F.col("next")))

    def change(day, held=0, dormant=0, leavers=0) -> Column:
        return F.struct(day.alias("day"), *[F.lit(n).cast("bigint").alias(name) for name, n in (
            ("held_pairs", held), ("dormant_pairs", dormant), ("leavers_with_access", leavers))])

    pairs = known.select(F.inline(F.array(
        change(F.col("delivered_on"), held=F.col("is_new")),
        change(F.when(dormant, turns), dormant=1),
        change(F.when(dormant, F.col("next")), dormant=-1))))
    leavers = (deliveries.groupBy("employee_id").agg(F.min("delivered_on").alias("first"))
               .join(employees.where((F.col("status") == LEAVER) & F.col("leave_date").isNotNull())
                     .select("employee_id", "leave_date"), "employee_id")
               .select(F.inline(F.array(change(F.greatest("first", "leave_date"), leavers=1)))))
    counts = ["held_pairs", "dormant_pairs", "leavers_with_access"]
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (pairs.unionByName(leavers).where("day is not null")
              .groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
              .join(deliveries.select(F.col("delivered_on").alias("day")).distinct()
                    .withColumn("delivered", F.lit(True)), "day", "left")
              .select("day", "delivered", *[F.sum(c).over(so_far).alias(c) for c in counts]))
    return totals.where("delivered").select(F.col("day").alias("delivered_on"), *counts).orderBy("delivered_on")


def access_state_history(deliveries: DataFrame) -> DataFrame:
    """One row per pair and period in which its earliest grant and latest use stayed the same.

    A period begins on ``valid_from`` and ends before ``valid_to``, which is null for the
    current state.  Rows of one pair and day are merged first, so a delivery that is sent many
    times does not lengthen a pair's history.
    """
    history = Window.partitionBy(*PAIR).orderBy("delivered_on")
    state = F.struct("granted_date", "last_used_date")
    known = (deliveries.groupBy(*PAIR, "delivered_on")
             .agg(F.min("granted_date").alias("granted_date"), F.max("last_used_date").alias("last_used_date"))
             .select(*PAIR, "delivered_on", F.min("granted_date").over(history).alias("granted_date"),
                     F.max("last_used_date").over(history).alias("last_used_date")))
    changed = known.withColumn("before", F.lag(state).over(history)).where("before is null or not before <=> struct(granted_date, last_used_date)")
    return changed.select(*PAIR, F.col("delivered_on").alias("valid_from"), F.lead("delivered_on").over(history).alias("valid_to"),
                          "granted_date", "last_used_date")


def access_on_days(history: DataFrame, days: DataFrame) -> DataFrame:
    """The states of :func:`access_state_history` that were valid on each ``day`` of ``days``.

    Periods and days meet in buckets of 30 days, so a day is only compared with the periods
    of its time, and many days are looked up in one pass.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    asked = days.select("day").distinct().withColumn("bucket", bucket(F.col("day")))
    span = asked.agg(F.min("day").alias("first"), F.max("day").alias("last"))    # one row
    begins = F.greatest("valid_from", "first")
    ends = F.least(F.coalesce(F.date_sub("valid_to", 1), F.col("last")), F.col("last"))
    return (history.join(F.broadcast(span), begins <= ends)
            .withColumn("bucket", F.explode(F.sequence(bucket(begins), bucket(ends))))
            .join(asked, "bucket").where("day >= valid_from and (valid_to is null or day < valid_to)")
            .select("day", *PAIR, "granted_date", "last_used_date"))


def review_finding_changes(t: AccessTables, deliveries: DataFrame, dormant_days: int = DORMANT_DAYS,
                           exempt_departments: Iterable[str] = EXEMPT_DEPARTMENTS) -> DataFrame:
    """Per delivery day and audit: findings open on that day, and how many it opened and cleared.

    Each finding states the days on which it begins (+1) and ends (-1).  These signed rows are
    summed per finding and day first, so one that ends and begins on the same day cancels out,
    then per day.  No day looks back at all earlier rows.
    """
    history = Window.partitionBy(*PAIR).orderBy("delivered_on")
    known = (deliveries.groupBy(*PAIR, "delivered_on").agg(F.max("last_used_date").alias("last_used_date"))
             .select(*PAIR, "delivered_on", F.max("last_used_date").over(history).alias("last_used_date"),
                     F.lead("delivered_on").over(history).alias("next")))
    days = deliveries.select("delivered_on").distinct()
    # For every day from the first delivery to the last, the delivery day that shows its changes:
    # one row per calendar day at most.
    after = F.coalesce(F.date_add(F.lag("delivered_on").over(Window.orderBy("delivered_on")), 1), F.col("delivered_on"))
    shown = (days.select("delivered_on", after.alias("after"))
             .select("delivered_on", F.explode(F.sequence("after", "delivered_on")).alias("turns")))
    first_day = days.agg(F.min("delivered_on").alias("first_day"))    # one row

    def change(day: str, n: int) -> Column:
        return F.struct(F.col(day).alias("delivered_on"), F.lit(n).alias("change"))

    dormant = (known.where("last_used_date is not null")
               .withColumn("turns", F.greatest("delivered_on", F.date_add("last_used_date", dormant_days))).drop("delivered_on")
               .join(shown, "turns").where("next is null or delivered_on < next")
               .select(*PAIR, F.inline(F.array(change("delivered_on", 1), change("next", -1))))
               .where("delivered_on is not null")
               .groupBy(*PAIR, "delivered_on").agg(F.sum("change").alias("change")))
    pairs = deliveries.groupBy(*PAIR).agg(F.min("delivered_on").alias("delivered_on"))
    leavers = (pairs.groupBy("employee_id").agg(F.min("delivered_on").alias("delivered_on"))
               .join(t.employees.where(F.col("status") == LEAVER).select("employee_id").distinct(), "employee_id"))
    movers = (pairs.join(t.catalog().select("entitlement_id", "owner_department"), "entitlement_id")
              .join(t.employees.where(F.col("status") == MOVER).select("employee_id", "department"), "employee_id")
              .where(mover_condition(exempt_departments)).groupBy(*PAIR).agg(F.min("delivered_on").alias("delivered_on")))
    in_use = (pairs.join(t.entitlement_dim().select("entitlement_id", "app_id"), "entitlement_id")
              .groupBy("employee_id", "app_id").agg(F.min("delivered_on").alias("delivered_on"))
              .join(t.employees.where(F.col("status") == ACTIVE).select("employee_id"), "employee_id", "left_semi")
              .groupBy("app_id").agg(F.min("delivered_on").alias("used_from")))
    unused = (t.applications.select("app_id").distinct().join(in_use, "app_id", "left").join(F.broadcast(first_day))
              .where("used_from is null or used_from > first_day")
              .select(F.inline(F.array(change("first_day", 1), change("used_from", -1)))).where("delivered_on is not null"))

    named = lambda rows, finding: rows.select("delivered_on", F.lit(finding).alias("finding"), "change")
    changes = (named(dormant, "dormant").unionByName(named(leavers.withColumn("change", F.lit(1)), "leaver"))
               .unionByName(named(movers.withColumn("change", F.lit(1)), "mover_creep"))
               .unionByName(named(unused, "unused_application")))
    findings = F.array(*map(F.lit, ("leaver", "dormant", "mover_creep", "unused_application")))
    zeros = days.select("delivered_on", F.explode(findings).alias("finding"), F.lit(0).alias("change"))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")
    so_far = Window.partitionBy("finding").orderBy("delivered_on")    # one row per delivery day
    return (changes.unionByName(zeros).groupBy("delivered_on", "finding")
            .agg(total(F.when(F.col("change") > 0, F.col("change"))).alias("opened"),
                 total(F.when(F.col("change") < 0, -F.col("change"))).alias("cleared"))
            .select("delivered_on", "finding", F.sum(F.col("opened") - F.col("cleared")).over(so_far).alias("open_findings"),
                    "opened", "cleared")
            .orderBy("delivered_on", "finding"))
