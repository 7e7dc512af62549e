"""Monthly latitude profiles per gas, at a finer resolution than the four bands.

Both interpolation and curve fitting work in sin(latitude), where equal steps cover equal areas,
and use the stations' actual latitudes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalis.functions.values import is_finite, linear
from zonalis.operators.rules import filter_background
from zonalis.scale.packing import pack_years, unpack_years

GRID_STEP = 15

# Monthly coverage required for a fit: distinct latitudes, and extent in degrees in each hemisphere.
MIN_LATITUDES = 4
MIN_LATITUDE_EXTENT = 30


def latitude_points(observations: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return monthly background means per distinct latitude as ``(gas, date, lat, mf, n_rows)``."""
    background = filter_background(
        observations.filter(is_finite("mf") & is_finite("lat")), site_rules
    )
    packed_years = pack_years(
        background, ["gas", "lat"], mf="avg(mf)", n_rows="count(*)"
    )
    return (
        unpack_years(packed_years)
        .filter("n_rows > 0")
        .select("gas", "date", "lat", "mf", "n_rows")
    )


def interpolate_zonal_surface(points: DataFrame) -> DataFrame:
    """Interpolate each month's points onto grid latitudes from pole to pole.

    Latitudes outside the observed range take the nearest value and are flagged ``is_outside``.
    Only the southernmost and northernmost points between adjacent grid lines affect the result,
    so each month is pre-aggregated to those.
    """
    strips = points.groupBy(
        "gas", "date", F.expr(f"int(floor(lat / {GRID_STEP})) AS strip")
    ).agg(
        F.expr("min(lat) AS south_lat"),
        F.expr("min_by(mf, lat) AS south_mf"),
        F.expr("max(lat) AS north_lat"),
        F.expr("max_by(mf, lat) AS north_mf"),
    )
    strip_window = Window.partitionBy("gas", "date").orderBy("strip")
    strips_with_prior = strips.withColumns(
        {
            "prior_strip": F.lag("strip").over(strip_window),
            "prior_lat": F.lag("north_lat").over(strip_window),
            "prior_mf": F.lag("north_mf").over(strip_window),
            "is_last": F.lead("strip").over(strip_window).isNull(),
        }
    ).filter("prior_strip IS NOT NULL OR NOT is_last OR south_lat < north_lat")

    # Each strip emits the grid lines since the previous non-empty strip; the last extends to the pole.
    pole_index = 90 // GRID_STEP
    grid_lines_sql = f"sequence(ifnull(prior_strip + 1, {-pole_index}), IF(is_last, {pole_index}, strip))"
    sin_grid, sin_south, sin_north = (
        f"sin(radians({lat}))" for lat in ("grid_lat", "prior_lat", "south_lat")
    )
    grid = (
        strips_with_prior.withColumn("line", F.expr(f"explode({grid_lines_sql})"))
        .withColumn("grid_lat", F.expr(f"line * {GRID_STEP}"))
        .withColumn(
            "inside_mf", linear(sin_grid, sin_south, "prior_mf", sin_north, "south_mf")
        )
    )
    return grid.selectExpr(
        "gas",
        "date",
        "grid_lat",
        """CASE WHEN line > strip THEN north_mf
                WHEN grid_lat = south_lat OR prior_strip IS NULL THEN south_mf
                ELSE inside_mf END AS mf""",
        "line > strip OR (prior_strip IS NULL AND grid_lat < south_lat) AS is_outside",
    )


def latitude_curve_means(points: DataFrame) -> DataFrame:
    """Compute monthly global and hemispheric means from a quadratic fit in sin(latitude).

    The least-squares fit needs only power sums, so it is solved in closed form after aggregation.
    """
    terms = {"s1": "s", "s2": "s * s", "s3": "s * s * s", "s4": "s * s * s * s"}
    terms |= {"y": "mf", "ys1": "mf * s", "ys2": "mf * s * s"}
    weighted_means = [
        f"sum(n_rows * {term}) / sum(n_rows) AS {name}" for name, term in terms.items()
    ]
    moments = (
        points.withColumn("s", F.expr("sin(radians(lat))"))
        .groupBy("gas", "date")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_latitudes"),
            F.expr("least(max(lat), -min(lat)) AS reach"),
            *map(F.expr, weighted_means),
        )
        .filter(f"n_latitudes >= {MIN_LATITUDES} AND reach >= {MIN_LATITUDE_EXTENT}")
    )
    covariances = moments.selectExpr(
        "*",
        "s2 - s1 * s1 AS c11",
        "s3 - s1 * s2 AS c12",
        "s4 - s2 * s2 AS c22",
        "ys1 - y * s1 AS cy1",
        "ys2 - y * s2 AS cy2",
    )
    fits = covariances.selectExpr(
        "*",
        "try_divide(c22 * cy1 - c12 * cy2, c11 * c22 - c12 * c12) AS b",
        "try_divide(c11 * cy2 - c12 * cy1, c11 * c22 - c12 * c12) AS c",
    ).withColumn("global_fit", F.expr("y - b * s1 - c * s2 + c / 3"))
    return fits.selectExpr(
        "gas",
        "date",
        "n_rows",
        "global_fit",
        "global_fit + b / 2 AS north_fit",
        "global_fit - b / 2 AS south_fit",
    )
