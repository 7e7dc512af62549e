"""Operators for individual samples: fortnightly flasks and hourly in situ readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.functions.months import truncate_to_month, seconds_between
from zonalis.operators.rules import attach_location
from zonalis.scale.copies import deduplicate_by_id
from zonalis.scale.ordering import with_neighbours
from zonalis.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY

# A usable sample is finite and has either passed quality control or not been checked yet.
IS_USABLE = "abs(mf) < double('inf') AND (flag IS NULL OR flag = 'ok')"
IS_FLASK = "kind = 'flask'"
IS_IN_SITU = "kind = 'insitu'"


def deduplicate_samples(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(sample_id, gas, site, sampled_at, mf, *extra_cols)``, deduplicated by sample ID."""
    projected = samples.select(
        "sample_id", *SERIES_KEY, "sampled_at", "mf", *extra_cols
    )
    return deduplicate_by_id(projected, "sample_id")


def usable_samples(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to samples that are valid for averaging and apply :func:`deduplicate_samples`."""
    return deduplicate_samples(samples.filter(IS_USABLE), *extra_cols)


def samples_to_monthly(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate samples by series and month into the ``obs_long`` schema, weighting all equally."""
    monthly = (
        usable_samples(samples)
        .groupBy(*SERIES_KEY, truncate_to_month("sampled_at").alias("date"))
        .agg(
            F.expr("avg(mf) AS mf"),
            F.expr("stddev_samp(mf) AS sd"),
            F.expr("int(count(*)) AS n"),
        )
    )
    return attach_location(monthly, sites).select(
        *SERIES_MONTH_KEY, "mf", "sd", "lat", "n"
    )


def flask_pair_means(samples: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Average flask samples by series and ``pair_id``.

    ``agrees`` is true if the spread is at most ``tolerance`` times the absolute mean, and null for
    a single flask.
    """
    flasks = usable_samples(
        samples.filter(f"{IS_FLASK} AND pair_id IS NOT NULL"), "pair_id"
    )
    pairs = flasks.groupBy(*SERIES_KEY, "pair_id").agg(
        F.expr("min(sampled_at) AS sampled_at"),
        F.expr("int(count(*)) AS n_flasks"),
        F.expr("avg(mf) AS mf"),
        F.expr("max(mf) - min(mf) AS spread"),
    )
    within_tolerance = F.expr(
        f"IF(n_flasks > 1, spread <= {tolerance} * abs(mf), NULL)"
    )
    return pairs.withColumn("agrees", within_tolerance)


def match_flasks_to_insitu(samples: DataFrame, max_seconds: int = 7200) -> DataFrame:
    """As-of join each flask to the nearest in situ reading in its series within ``max_seconds``.

    Ties are broken by the earlier timestamp, then the lowest ID. Both kinds are sorted into one
    timeline, so each flask is compared with only its two adjacent readings, at any sampling rate.
    """
    flasks = usable_samples(samples.filter(IS_FLASK)).withColumn(
        "is_flask", F.lit(True)
    )
    readings = (
        samples.filter(f"{IS_IN_SITU} AND {IS_USABLE}")
        .groupBy(*SERIES_KEY, "sampled_at")
        .agg(
            F.expr("min(sample_id) AS sample_id"), F.expr("min_by(mf, sample_id) AS mf")
        )
        .withColumn("is_flask", F.lit(False))
    )
    timeline = with_neighbours(
        flasks.unionByName(readings),
        keys=SERIES_KEY,
        order=["sampled_at", "is_flask", "sample_id"],
        value=F.expr("IF(is_flask, NULL, struct(sample_id, sampled_at, mf))"),
    )
    seconds_since_prev = seconds_between("previous.sampled_at", "sampled_at")
    seconds_until_next = seconds_between("sampled_at", "following.sampled_at")
    seconds_to_nearest = F.least(seconds_since_prev, seconds_until_next)
    nearest_reading = F.when(
        seconds_since_prev == seconds_to_nearest, F.col("previous")
    ).otherwise(F.col("following"))
    reading = F.when(seconds_to_nearest <= max_seconds, nearest_reading)
    matched = timeline.filter("is_flask").withColumn("reading", reading)
    return matched.select(
        "sample_id",
        *SERIES_KEY,
        F.expr("mf AS flask_mf"),
        F.expr("reading.sample_id AS insitu_id"),
        F.expr("reading.mf AS insitu_mf"),
        seconds_between("sampled_at", "reading.sampled_at")
        .cast("double")
        .alias("offset_seconds"),
    )
