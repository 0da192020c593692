"""Where each entity stands on a day: the newest value of every series that is not too old."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.monthly import valid_observations

#: Calendar days for which a value counts, by the frequency of its series.
MAX_AGE = {"D": 7, "M": 62, "Q": 184}


def known_on_date(panel: DataFrame, max_age: dict[str, int] = MAX_AGE) -> DataFrame:
    """For every business day and entity, the newest value of each series within its age limit.

    Days run from the entity's first valid observation to its last. From each
    observation to the next one of its series the same values are known: the latest
    of every frequency. So the days between the two follow from that one row, and
    nothing is compared or sorted once there is a row for each day. The work is dealt
    by entity and series; an entity with many series is spread over many tasks.

    Rows of frequencies without a limit are left out. Of several values of a day
    the greatest counts.
    """
    own = ["entity_id", "series_id"]
    valid = valid_observations(panel).filter(F.col("native_frequency").isin(*max_age))
    last = valid.groupBy("entity_id").agg(F.max("observation_date").alias("last"))
    dealt = valid.join(last, "entity_id").repartition(*own)
    in_order = Window.partitionBy(*own).orderBy("observation_date", "observation_value")
    value = F.struct("observation_date", "observation_value")
    latest = [F.last(F.when(F.col("native_frequency") == f, value), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"latest_{i}") for i, f in enumerate(max_age)]
    following = F.date_sub(F.lead("observation_date").over(in_order), 1)
    until = F.least(following, F.date_add("observation_date", max(max_age.values())), F.col("last"))
    # Only the greatest value of a day is followed by a later date.
    days = dealt.select(*own, "observation_date", *latest, until.alias("until")).filter(F.col("until") >= F.col("observation_date")) \
        .withColumn("as_of_date", F.explode(F.sequence("observation_date", "until"))).filter(F.weekday("as_of_date") < 5)
    counting = [F.when(F.date_diff("as_of_date", f"latest_{i}.observation_date") <= limit, F.col(f"latest_{i}"))
                for i, limit in enumerate(max_age.values())]
    newest = days.select(*own, "as_of_date", F.greatest(*counting, F.lit(None)).alias("newest")).filter(F.col("newest").isNotNull())
    return newest.select("entity_id", "as_of_date", "series_id", "newest.observation_value", "newest.observation_date",
                         F.date_diff("as_of_date", "newest.observation_date").alias("age_days"))
