"""Earlier incidents like a given one.

An incident is described by its signature, the set of its message templates. Incidents with equal signatures form a
class, and only classes are compared: two of them are similar enough only if they share one of the rarest templates of
each. An incident then needs no list of all earlier incidents of a similar class. Those of a class are numbered by time;
the number of earlier ones gives the places of the latest few, and these are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aitlens.session import materialize

INCIDENT = ["session_id", "incident_id"]
DAY_MICROS = 86_400_000_000


def signatures(events: DataFrame) -> DataFrame:
    """(session_id, incident_id, start, templates, class) from events with subsystem, masked message and ``ts``."""
    template = F.xxhash64("subsystem", "masked")
    sets = events.groupBy(*INCIDENT).agg(F.min("ts").alias("start"), F.array_sort(F.collect_set(template)).alias("templates"))
    return sets.withColumn("class", F.xxhash64("templates"))


def similar_classes(classes: DataFrame, percent: int) -> DataFrame:
    """(class, other, similarity) of classes that share ``percent`` in a hundred of their templates, themselves included."""
    held = classes.select("class", F.size("templates").alias("n"), F.explode("templates").alias("template"))
    rare = held.groupBy("template").agg(F.count("*").alias("classes"))
    order = Window.partitionBy("class").orderBy("classes", "template")
    prefix = (held.join(rare, "template").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).select("template", "class", "n"))
    other = prefix.select("template", F.col("class").alias("other"), F.col("n").alias("m"))
    fits = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (F.col("class") < F.col("other"))
    met = prefix.join(other, "template").where(fits).select("class", "other").distinct()
    sets = classes.select("class", "templates")
    both = met.join(sets, "class").join(sets.select(F.col("class").alias("other"), F.col("templates").alias("others")), "other")
    common = F.size(F.array_intersect("templates", "others"))
    rated = both.select("class", "other", common.alias("common"), (F.size("templates") + F.size("others") - common).alias("either"))
    rated = materialize(rated.where(F.col("common") * 100 >= F.col("either") * percent).select(
        "class", "other", (F.col("common") / F.col("either")).alias("similarity")))
    return (rated.unionByName(rated.select(F.col("other").alias("class"), F.col("class").alias("other"), "similarity"))
            .unionByName(classes.select("class", F.col("class").alias("other"), F.lit(1.0).alias("similarity"))))


def similar_earlier(events: DataFrame, percent: int = 50, top: int = 3) -> DataFrame:
    """The ``top`` most similar incidents of other sessions that began before each incident.

    ``events`` are those of all incidents, with subsystem, masked message and ``ts``. Among equally similar ones the
    latest come first. Events with one template belong to one incident of their session, so an incident has no similar
    one in its own session.
    """
    found = materialize(signatures(events).where("start is not null"))
    classes = materialize(found.groupBy("class").agg(F.first("templates").alias("templates")))
    # Latest first among equal starts means: the smaller session gets the higher number.
    order = [F.col("start"), F.desc("session_id"), F.desc("incident_id")]
    day = F.floor(F.unix_micros("start") / DAY_MICROS)
    placed = found.select("class", *INCIDENT, "start", day.alias("day"))
    per_day = placed.groupBy("class", "day").agg(F.count("*").alias("n"))
    asks = materialize(found.join(similar_classes(classes, percent), "class").select(
        F.struct(*INCIDENT).alias("ask"), F.col("other").alias("class"), "similarity", "start", day.alias("day")))
    # Incidents and questions of a day in order: a question comes before incidents that start with it.
    days = per_day.select("class", "day", "n").unionByName(asks.select("class", "day", F.lit(0).cast("long").alias("n")).distinct())
    earlier = days.groupBy("class", "day").agg(F.sum("n").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(
        Window.partitionBy("class").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    both = placed.withColumn("one", F.lit(1)).unionByName(asks.withColumn("one", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy("class", "day").orderBy(F.col("start"), F.col("one"), *order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    numbered = materialize(both.withColumn("rank", F.sum("one").over(upto)).join(earlier, ["class", "day"])
                           .withColumn("rank", F.col("rank") + F.col("before")))
    past = numbered.where("one = 1").select("class", "rank", F.col("session_id").alias("past_session_id"),
                                            F.col("incident_id").alias("past_incident_id"), F.col("start").alias("past_start_ts"))
    wanted = numbered.where("one = 0 and rank > 0").select("ask", "class", "similarity", F.explode(F.sequence(
        F.greatest(F.col("rank") - top + 1, F.lit(1)), F.col("rank"))).alias("rank"))
    best = Window.partitionBy("ask").orderBy(F.desc("similarity"), F.desc("past_start_ts"), "past_session_id", "past_incident_id")
    return (wanted.join(past, ["class", "rank"]).withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
            .select("ask.*", F.col("position").cast("int").alias("position"), "past_session_id", "past_incident_id", "past_start_ts",
                    "similarity"))
