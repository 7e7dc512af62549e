"""Pollution scoring for samples, using a classifier trained on quality-control flags."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.months import month_number
from zonalis.operators.samples import deduplicate_samples
from zonalis.operators.series import drop_missing, month_range_window
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import materialize
from zonalis.sources.schemas import SERIES_KEY

log = logging.getLogger(__name__)

# Iteration limit. A fit that reaches it is treated as non-convergent and fails the job.
RUNAWAY_ITERATIONS = 2_000

# Clean-air baselines that each sample is compared against, one feature per baseline.
_BASELINES = ("median", "lower_quartile", "season_median")


def score_pollution(samples: DataFrame, end_year: int) -> DataFrame:
    """Return ``(sample_id, gas, site, flag, score)`` for the samples taken after ``end_year``.

    A logistic regression is trained on the ``ok`` and ``polluted`` flags through ``end_year``. If
    either class is missing, the score falls back to a sigmoid of the excess over the lower quartile.
    """
    candidates = drop_missing(
        samples.filter("flag IS NULL OR flag IN ('ok', 'polluted')")
    )
    features = materialize(
        _build_excess_features(deduplicate_samples(candidates, "flag"))
    )
    features = features.withColumn("features", array_to_vector(F.array(*_BASELINES)))
    in_training_period = F.col("month") < 12 * (end_year + 1)
    training_df = features.filter(in_training_period & F.isnotnull("flag"))
    inference_df = features.filter(~in_training_period)

    if training_df.select("flag").distinct().count() < 2:
        log.warning(
            "Flags through %d lack ok or polluted; scoring by excess alone", end_year
        )
        scored_df = inference_df.withColumn(
            "score", F.expr("1 / (1 + exp(2 - lower_quartile))")
        )
    else:
        labelled_df = training_df.withColumn(
            "label", F.expr("double(flag = 'polluted')")
        )
        classifier = LogisticRegression(
            regParam=1e-3, tol=1e-3, maxIter=RUNAWAY_ITERATIONS
        )
        model = classifier.fit(labelled_df)
        if model.summary.totalIterations >= RUNAWAY_ITERATIONS:
            raise RuntimeError("the pollution classifier does not converge")
        scored_df = model.transform(inference_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored_df.select("sample_id", *SERIES_KEY, "flag", "score")


def _build_excess_features(samples: DataFrame) -> DataFrame:
    """Compute each sample's excess over the ``_BASELINES``, scaled by its series' typical scatter.

    Scaling makes gases comparable, and the asinh transform compresses extreme values. Approximate
    quantiles let high-volume station months be partially aggregated before the shuffle.
    """
    dated_df = samples.withColumn("month", month_number("date(sampled_at)"))
    quartiles_sql = "percentile_approx(mf, array(0.25, 0.5), 1000)"
    monthly_stats = dated_df.groupBy(*SERIES_KEY, "month").agg(
        F.expr(f"{quartiles_sql}[0] AS lower_quartile"),
        F.expr(f"{quartiles_sql}[1] AS median"),
        F.expr("nullif(stddev_samp(mf), 0) AS sd"),
    )
    lower_quartile_sd = F.percentile_approx("sd", 0.25).over(
        Window.partitionBy(*SERIES_KEY)
    )
    baselines = monthly_stats.withColumns(
        {
            "season_median": F.avg("median").over(month_range_window(-1, 1)),
            "scatter": F.greatest(
                lower_quartile_sd, F.expr("abs(median) / 1000"), F.lit(1e-12)
            ),
        }
    )
    return join_skewed(dated_df, baselines, [*SERIES_KEY, "month"], "inner").selectExpr(
        "sample_id",
        *SERIES_KEY,
        "flag",
        "month",
        *(
            f"asinh((mf - {baseline}) / scatter) AS {baseline}"
            for baseline in _BASELINES
        ),
    )
