"""Preset catalog, rules and header templates for the halocarbons in the ozone assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.sources.network import LONG_PROGRAM, WIDE_PROGRAM, create_small_table

# The published gases, in output order.
GASES = """
    CFC11 CFC12 CFC113 CH3CCl3 CCl4 C2Cl4 CH2Cl2 HCFC22 HCFC141b HCFC142b H1211 H1301 H2402
    CH3Br CH3Cl CFC115 HCFC124 HCFC133a CFC13 HFC32 HFC125 HFC134a CH2ClCH2Cl HFC143a HFC152a
    HFC227ea HFC365mfc HFC236fa CF4 SF6 COS SO2F2
""".split()

# The gases read from the wide source.
WIDE_GASES = "CFC11 CFC12 CFC113 CCl4 SF6".split()

# The default background stations.
BACKGROUND_SITES = (
    "alt sum brw cgo kum mhd mlo mlo_pfp nwr thd rpb smo ush psa spo".split()
)

# Background stations that are too polluted or contaminated for certain gases.
EXCLUDED_SITES = {
    "CH2Cl2": ["mhd"],
    "HFC32": ["mhd", "rpb"],
    "HFC125": ["mhd", "rpb"],
    "HFC134a": ["mhd"],
    "HFC143a": ["mhd", "rpb"],
    "HFC152a": ["mhd"],
    "HFC227ea": ["mhd"],
    "HFC365mfc": ["mhd"],
    "HFC236fa": ["mhd", "rpb", "spo"],
}

# Latitude overrides for weighting. The South Pole is shifted north for every gas to get a nonzero
# weight. The Antarctic Peninsula station is shifted south for certain gases to reduce its weight.
POLE_OVERRIDE = ("spo", -65.0)
PENINSULA_OVERRIDE = ("psa", -80.0)
PENINSULA_GASES = (
    "CH2Cl2 HFC32 HFC125 HFC134a HFC143a HFC152a HFC227ea HFC365mfc HFC236fa".split()
)

HEADER_TEMPLATES = {
    "per_gas": (
        "# {gas}: annual mean mole fractions in ppt, by latitude band and for the globe\n"
        "# Each year runs from {aggregation_range}.\n"
        "# NaN marks a year in which some band lacks a month.\n"
        "# Written {generated_on} UTC\n"
    ),
    "all_gases": (
        "# Global annual mean mole fractions in ppt, one column per gas\n"
        "# Each year runs from {aggregation_range}.\n"
        "# NaN marks a year in which some band lacks a month.\n"
        "# Written {generated_on} UTC\n"
    ),
}


def halocarbon_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the preset input tables for ``Network(spark, folder, **halocarbon_tables(spark))``."""
    per_gas_rules = [
        (gas, [site for site in BACKGROUND_SITES if site not in excluded])
        for gas, excluded in EXCLUDED_SITES.items()
    ]
    rows_by_table = {
        "gas_catalog": [
            (gas, ordinal, WIDE_PROGRAM if gas in WIDE_GASES else LONG_PROGRAM)
            for ordinal, gas in enumerate(GASES)
        ],
        "site_rules": [(None, BACKGROUND_SITES), *per_gas_rules],
        "lat_overrides": [
            (None, *POLE_OVERRIDE),
            *((gas, *PENINSULA_OVERRIDE) for gas in PENINSULA_GASES),
        ],
        "header_templates": list(HEADER_TEMPLATES.items()),
    }
    return {
        name: create_small_table(spark, name, rows)
        for name, rows in rows_by_table.items()
    }
