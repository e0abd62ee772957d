"""Episodes of care, readmissions within 30 days, and how full each hospital was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READMISSION_DAYS = 30


def split_stays(stays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stays with a valid period, and those set aside; a stay that landed twice counts once."""
    once = stays.dropDuplicates(["stay_id"])
    valid = F.coalesce(F.col("discharged_on") >= F.col("admitted_on"), F.lit(False))
    return once.where(valid), once.where(~valid)


def readmission_episodes(stays: DataFrame) -> DataFrame:
    """One row per episode: stays of a patient that overlap or follow each other without a free day.

    ``stays`` are the valid ones of :func:`split_stays`. ``readmitted_30d`` is null where the data end
    before 30 days have passed without a readmission.
    """
    before = Window.partitionBy("patient_id").orderBy("admitted_on", "stay_id").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.col("admitted_on") > F.max("discharged_on").over(before), F.lit(True))
    so_far = Window.partitionBy("patient_id").orderBy("admitted_on", "stay_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = stays.withColumn("first", first.cast("int")).withColumn("episode", F.sum("first").over(so_far))
    episodes = numbered.groupBy("patient_id", "episode").agg(
        F.min("admitted_on").alias("episode_start"),
        F.max("discharged_on").alias("episode_end"),
        F.count("*").alias("stay_count"),
        F.max_by("medical_condition", F.struct("discharged_on", "stay_id")).alias("medical_condition"),
    )
    last_seen = F.lit(stays.agg(F.max("admitted_on")).first()[0]).cast("date")
    following = F.lead("episode_start").over(Window.partitionBy("patient_id").orderBy("episode_start"))
    days = F.date_diff(following, F.col("episode_end"))
    unknown = F.col("days_to_next").isNull() & (F.date_add("episode_end", READMISSION_DAYS) > last_seen)
    return episodes.withColumn("days_to_next", days).select(
        "patient_id", "episode_start", "episode_end", "stay_count", "medical_condition", "days_to_next",
        F.when(~unknown, F.coalesce(F.col("days_to_next") <= READMISSION_DAYS, F.lit(False))).alias("readmitted_30d"),
    )


def readmission_rate_by_condition(episodes: DataFrame) -> DataFrame:
    """Share of episodes that were followed by a readmission, per condition of the episode."""
    known = episodes.where(F.col("readmitted_30d").isNotNull())
    counts = known.groupBy("medical_condition").agg(F.count("*").alias("episode_count"), F.count_if("readmitted_30d").alias("readmitted_count"))
    share = F.col("readmitted_count").cast("decimal(20,0)") * 100 / F.col("episode_count")
    return counts.withColumn("readmission_pct", F.round(share, 2).cast("double"))


def hospital_peak_occupancy(clean: DataFrame) -> DataFrame:
    """Per hospital: stays, days in bed, and the most patients in house on one day with the first such day.

    Arrivals and departures are summed per hospital and day before they are run through in order, so
    even a hospital with a large part of all stays has no more rows than days.
    """
    start, end = F.col("date_of_admission"), F.col("discharge_date")
    stays = clean.where(F.col("hospital").isNotNull() & (end >= start)).select("hospital", start.alias("start"), end.alias("end"))
    moves = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))
    by_day = stays.select("hospital", moves.alias("m")).groupBy("hospital", F.col("m.day").alias("day")).agg(F.sum("m.change").alias("change"))
    in_house = F.sum("change").over(Window.partitionBy("hospital").orderBy("day"))
    peaks = by_day.withColumn("patients", in_house).groupBy("hospital").agg(
        F.max("patients").alias("peak_patients"), F.min_by("day", F.struct(-F.col("patients"), F.col("day"))).alias("day")
    )
    totals = stays.groupBy("hospital").agg(F.count("*").alias("stay_count"), F.sum(F.date_diff("end", "start")).alias("bed_days"))
    return totals.join(peaks, "hospital").select(
        "hospital", "stay_count", "bed_days", "peak_patients", F.when(F.col("peak_patients") > 0, F.col("day")).alias("peak_day")
    )
