"""Reading a curated table as it stood at the end of any month.

The history keeps, per key, the latest version that had arrived in each month.
That is all a month's end can show, so repeats and versions replaced within a
month take no room.  Counts over time never rebuild the table month by month:
every version adds to the counts when it arrives and is taken off again when
the next one does.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..ml.common import written
from .curate import KEY, VERSION, latest_versions

ARRIVED = "arrived_month"


def keep_history(rows: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Each key's latest version per month of arrival, stored in order of months, so
    that reading an early state skips later ones.  Rows without a version are left out."""
    others = [c for c in rows.columns if c != key]
    latest = (rows.where(F.col(version).isNotNull()).groupBy(key, utc_month(version).alias(ARRIVED))
              .agg(F.max_by(F.struct(*others), F.col(version)).alias("kept")))
    return written(latest.select(key, ARRIVED, "kept.*").sortWithinPartitions(ARRIVED), "curated-history")


def as_of(history: DataFrame, month_start: date, key: str = KEY, version: str = VERSION) -> DataFrame:
    """The curated table at the end of the month that begins on ``month_start``."""
    return latest_versions(history.where(F.col(ARRIVED) <= F.lit(month_start)).drop(ARRIVED), key, version)


def monthly_state(history: DataFrame, flags: dict[str, Column], happened_at: str, key: str = KEY) -> DataFrame:
    """Per month from the first arrival to the last: keys known (``n_known``), those with
    each flag, those replaced later (``n_outdated``), and those that had happened by then
    but arrived later (``n_absent``).  One row per month reaches the last step.
    """
    in_time = Window.partitionBy(key).orderBy(ARRIVED)
    first, replaced = F.min(ARRIVED).over(in_time), F.lead(ARRIVED).over(in_time)
    versions = history.select(key, ARRIVED, utc_month(happened_at).alias("happened"),
                              *[F.coalesce(flag.cast("long"), F.lit(0)).alias(name) for name, flag in flags.items()])
    versions = versions.withColumns({"first": first, "replaced": replaced})
    names = ["n_known", *flags, "n_outdated", "n_absent"]

    def change(month: Column, when: Column, **by: Column | int) -> Column:
        counts = [F.lit(by.get(name, 0)).cast("long").alias(name) if isinstance(by.get(name, 0), int) else by[name].alias(name)
                  for name in names]
        return F.when(when, F.struct(month.alias("month_start"), *counts))

    is_replaced = F.col("replaced").isNotNull()
    late = F.col("replaced").isNull() & (F.col("happened") < F.col("first"))
    changes = F.array_compact(F.array(
        change(F.col(ARRIVED), F.lit(True), n_known=(F.col("first") == F.col(ARRIVED)).cast("long"),
               n_outdated=is_replaced.cast("long"), **{name: F.col(name) for name in flags}),
        change(F.col("replaced"), is_replaced, n_outdated=-1, **{name: -F.col(name) for name in flags}),
        change(F.col("happened"), late, n_absent=1),
        change(F.col("first"), late, n_absent=-1)))
    span = history.agg(F.min(ARRIVED).alias("since"), F.max(ARRIVED).alias("until")).where("since is not null")
    months = span.select(F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month_start"), "since")
    sums = versions.select(F.inline(changes)).unionByName(months.select("month_start", *[F.lit(0).cast("long").alias(n) for n in names]))
    monthly = sums.groupBy("month_start").agg(*[F.sum(n).alias(n) for n in names])
    until_now = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month_start", *[F.sum(n).over(until_now).alias(n) for n in names]).join(
        months.select("month_start"), "month_start", "left_semi")
