"""A stored annual table that is updated incrementally by month instead of fully recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.operators import annual
from zonalis.operators.annual import ANNUAL_KEY
from zonalis.operators.bands import MEAN_COLUMNS
from zonalis.sources.tables import StoredTable, build_partition_expr

MONTH_KEY = ("gas", "date")


class AnnualStore:
    """A ``monthly`` table and the ``annual`` table derived from it, stored in one folder.

    An annual row exists for each window with at least one monthly band mean; ``band_months`` counts
    them, up to 48. The annual table is committed last, so its commit marks a batch as applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = build_partition_expr(spark, ["gas"], "date")
        self.monthly = StoredTable(
            spark, f"{folder}/monthly", MONTH_KEY, section=partition_expr
        )
        self.annual = StoredTable(spark, f"{folder}/annual", ANNUAL_KEY)

    def amend(
        self,
        monthly: DataFrame,
        batch_id: str,
        affected_months: DataFrame | None = None,
    ) -> None:
        """Upsert monthly means and recompute only the annual windows that contain them.

        Pass the recomputed ``(gas, date)`` keys as ``affected_months`` if some may no longer have
        any values. Those months are deleted, along with any windows left empty.
        """
        self.monthly.upsert(monthly, batch_id, clear=affected_months)
        if not self.annual.exists():
            self.annual.replace(
                build_annual_rows(annual.assign_annual_windows(self.monthly.read())),
                batch_id,
            )
            return
        changed = monthly if affected_months is None else affected_months
        windows = annual.assign_annual_windows(changed).select(*ANNUAL_KEY).distinct()
        # Shifting a month by +/-6 months gives the calendar years that its two windows span.
        shifted_dates = F.explode(
            F.array(F.add_months("date", -6), F.add_months("date", 6))
        ).alias("date")
        stored = annual.assign_annual_windows(
            self.monthly.read(near=changed.select("gas", shifted_dates))
        )
        annual_rows = build_annual_rows(
            stored.join(windows, list(ANNUAL_KEY), "left_semi")
        )
        self.annual.upsert(
            annual_rows, batch_id, clear=None if affected_months is None else windows
        )


def build_annual_rows(windowed_months: DataFrame) -> DataFrame:
    """Compute the means and ``band_months`` of each annual window, masking incomplete means."""
    band_months = F.expr("hn_months + ln_months + ls_months + hs_months AS band_months")
    means = annual.mask_incomplete_windows(annual.aggregate_windows(windowed_months))
    return means.select(*ANNUAL_KEY, *MEAN_COLUMNS, band_months)
