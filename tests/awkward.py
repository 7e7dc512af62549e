"""A small synthetic monitoring network covering every edge case the input rules allow.

All values, including the deliberately corrupted cells and downloads, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonalis.sources.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

SITE_COORDINATES = {
    "pole": (90.0, 0.0),
    "pole2": (89.9, 170.0),
    "edge": (30.0, 10.0),
    "edge_twin": (30.0, 10.0),
    "town": (30.1, 10.1),
    "low": (29.9, -60.0),
    "equator": (0.0, 179.95),
    "east": (-0.05, -179.95),
    "isle": (-15.0, 40.0),
    "cape": (-30.0, 20.0),
    "ice": (-63.0, 5.0),
    "south": (-90.0, 33.0),
    "Åland": (60.2, 20.0),
    "nowhere": (None, None),
    "lost": (NAN, 3.0),
    "adrift": (12.0, INF),
}
WIDE_SITES = [
    "pole",
    "edge",
    "edge_twin",
    "low",
    "east",
    "cape",
    "south",
    "nowhere",
    "stranger",
]
LONG_GASES = [
    "XFC21",
    "007",
    "ab",
    "AB",
    "Open",
    "Shut",
    "Flat",
    "Zero",
    "Free",
    "Both",
    "North",
]
MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "nd",
    "NaN",
    "inf",
    "1.5d",
    "3,25",
    "0x10",
    "1e999",
    "7\n",
    "\t7",
    "+",
    "٣",
]

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(folder: Path, seed: int = 1) -> str:
    """Write all ten input tables as Parquet, with their rows in random order."""
    rng = random.Random(seed)
    obs_long = list(_generate_long_rows(rng))
    tables = {
        "obs_long": obs_long,
        "obs_wide": list(_generate_wide_rows(rng)),
        "obs_revisions": list(_generate_revisions(rng, obs_long)),
        "air_samples": list(_generate_samples(rng)),
        "source_files": [
            (file_id, *file)
            for file_id, file in enumerate(_generate_downloads(rng), -2)
        ],
        "sites": [(site, *coords) for site, coords in SITE_COORDINATES.items()],
        **_build_rule_tables(),
    }
    wide_columns = [
        name + suffix
        for name in (*WIDE_SITES, "nh", "sh", "global")
        for suffix in ("", "_sd")
    ]
    for name, rows in tables.items():
        extra_columns = (
            dict.fromkeys([*wide_columns, "programs"], "string")
            if name == "obs_wide"
            else {}
        )
        schema = pa.schema(
            {
                c: ARROW_TYPES[dtype]
                for c, dtype in (TABLE_SCHEMAS[name] | extra_columns).items()
            }
        )
        rng.shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _build_rule_tables() -> dict[str, list[tuple]]:
    long_gases = [
        "XFC21",
        "007",
        "ab",
        "AB",
        "Open",
        "Shut",
        "Flat",
        "Zero",
        "North",
        "Unplaced",
    ]
    programs = ["msd", None, "Combined"]
    return {
        "gas_catalog": [
            *(
                (gas, 3000 * (2 - i // 2), programs[i % 3])
                for i, gas in enumerate(long_gases)
            ),
            *((gas, 7, "combined") for gas in ("Both", "Wide", "Blank", "Absent")),
            ("Misrouted", 9, "msd"),
        ],
        "site_rules": [
            (None, ["pole", "edge", "edge_twin", "low", "equator", None, "nowhere"]),
            (None, ["east", "isle", "cape", "ice", "south", "edge", "stranger"]),
            (None, []),
            ("ab", ["pole", "edge", "equator", "isle"]),
            ("ab", ["south", "isle", "CAPE"]),
            ("Open", None),
            ("Open", ["edge"]),
            ("Shut", []),
            ("Ghost", ["edge"]),
        ],
        "lat_overrides": [
            (None, "south", -65.0),
            (None, "low", NAN),
            ("007", "south", INF),
            ("007", "low", 31.0),
            ("007", "nowhere", -10.0),
            ("ab", "equator", -1.0),
            ("AB", "town", 5.0),
            ("Wide", "stranger", 12.0),
            ("Phantom", "atlantis", 1.0),
        ],
        "header_templates": [
            (
                "per_gas",
                "# {gas} ± 5% 'q' \\n $1 %s {gas}\n# {aggregation_range}\n# {generated_on}\n",
            ),
            ("all_gases", "# {generated_on}, {aggregation_range}, {generated_on}\n#\n"),
        ],
    }


def _months_since(first_year: int) -> list[date]:
    return [
        date(first_year + n // 12, n % 12 + 1, 1)
        for n in range(3, (2026 - first_year) * 12 + 2)
    ]


def _simulate_mole_fraction(rng: random.Random, site: str, day: date) -> float:
    lat = SITE_COORDINATES.get(site, (0, 0))[0]
    lat_factor = lat / 90 if lat and math.isfinite(lat) else 0
    seasonality = 2 * lat_factor * math.cos(2 * math.pi * day.month / 12)
    return (
        100
        + 3 * (day.year + day.month / 12 - 2020)
        + 4 * lat_factor
        + seasonality
        + rng.gauss(0, 0.3)
    )


def _maybe_corrupt(
    rng: random.Random, value: float | None, rate: float
) -> float | None:
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < rate else value


def _generate_long_rows(rng: random.Random):
    for gas in LONG_GASES:
        for site in [*SITE_COORDINATES, "EDGE", " edge", ""]:
            lat = SITE_COORDINATES.get(site, (45.0, 0))[0]
            for day in _months_since(2018):
                is_missing = (gas == "North" and not (lat or 0) >= 0) or (
                    gas,
                    day.year,
                ) == ("AB", 2021)
                if is_missing or rng.random() < 0.02:
                    continue
                reported_lat = -1.0 if (site, day.year) == ("equator", 2019) else lat
                for _ in range(rng.choice([1] * 20 + [2, 3])):
                    mf = {"Flat": 231.7, "Zero": 0.0}.get(
                        gas, _simulate_mole_fraction(rng, site, day)
                    )
                    mf = -mf if gas == "Free" else mf
                    sd = (
                        None
                        if site == "ice"
                        else _maybe_corrupt(rng, rng.random(), 0.1)
                    )
                    row = (
                        gas,
                        site,
                        day,
                        _maybe_corrupt(rng, mf, 0.02),
                        sd,
                        _maybe_corrupt(rng, reported_lat, 0.01),
                        3,
                    )
                    yield from [row] * rng.choice([1] * 30 + [2])
    yield "Unplaced", "nowhere", date(2020, 5, 1), 1.0, None, None, None
    yield "Unplaced", "edge", date(2023, 5, 1), NAN, None, 30.0, 0


def _format_wide_cell(rng: random.Random, value: float) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_NUMBERS)
    return rng.choice(["{:.7f}", " {:.7f}  ", "{:.9e}", "+{:.9E}"]).format(value)


def _generate_wide_rows(rng: random.Random):
    for gas in ("Both", "Wide", "Blank", "Misrouted", "XFC21"):
        for day in _months_since(2019):
            if rng.random() < 0.02:
                continue
            cells = []
            for site in (*WIDE_SITES, "nh", "sh", "global"):
                mf_and_sd = [
                    _format_wide_cell(rng, _simulate_mole_fraction(rng, site, day)),
                    _format_wide_cell(rng, rng.random()),
                ]
                if gas == "Blank" or (gas, site) == ("Both", "pole"):
                    mf_and_sd = [None, None]
                elif (gas, site) == ("Wide", "pole"):
                    mf_and_sd = [None, "nd"]
                cells += mf_and_sd
            yield gas, day, *cells, "1101"


def _generate_revisions(rng: random.Random, obs_long: list[tuple]):
    keys = [row[:3] for row in rng.sample(obs_long, 150) if row[0] != "Flat"]
    keys += [("XFC21", "isle", date(2016, 2, 1)), ("Novel", "edge", date(2020, 1, 1))]
    keys += [
        ("XFC21", site, date(2019, month, 1))
        for site in ("low", "edge")
        for month in range(1, 13)
    ]
    for i in range(500):
        gas, site, day = keys[i] if i < len(keys) else rng.choice(keys[:40])
        issued_at = datetime(2025, rng.randint(1, 8), 1)
        values = [
            _simulate_mole_fraction(rng, site, day),
            0.5,
            SITE_COORDINATES.get(site, (1.0,))[0],
        ]
        row = (
            i * 7919 % 503,
            *(gas, site, day),
            rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"]),
            *(_maybe_corrupt(rng, value, 0.1) for value in values),
            rng.choice([None, 4]),
            issued_at,
            issued_at + timedelta(days=rng.choice([0, 1, 100])),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])
    deleted_at = datetime(2025, 7, 1)
    yield 900, "Unplaced", "nowhere", date(
        2020, 5, 1
    ), "delete", None, None, None, None, deleted_at, deleted_at


def _generate_samples(rng: random.Random):
    samples = []
    for site in ("edge", "low", "east", "south", "town", "nowhere", "EDGE"):
        for visit in range(80):
            sampled_at = datetime(2022, 7, 3, 2, 30) + timedelta(days=14 * visit)
            pair_id = rng.choice([visit] * 9 + [None])
            samples += [(site, sampled_at, "flask", pair_id)] * rng.choice([1, 2, 2, 3])
            if site in ("edge", "town") and visit % 4 == 2:
                sampled_at -= timedelta(minutes=rng.choice([120, 121, 600]))
                for _ in range(rng.choice([1, 2, 40])):
                    samples.append((site, sampled_at, "insitu", None))
                    minutes = rng.choice([0, 60, 60, 60, 150, 240])
                    sampled_at += timedelta(
                        minutes=minutes, microseconds=rng.choice([0] * 9 + [1])
                    )
    sample_ids = rng.sample(range(len(samples)), len(samples))
    for sample_id, (site, sampled_at, sample_type, pair_id) in zip(sample_ids, samples):
        flag = rng.choice(
            ["ok"] * 12 + [None, None, "polluted", "polluted", "reject", "OK"]
        )
        mf = _simulate_mole_fraction(rng, site, sampled_at) + (
            rng.expovariate(0.1) if flag == "polluted" else 0
        )
        row = (
            sample_id,
            "XFC21",
            site,
            sampled_at,
            sample_type,
            pair_id,
            _maybe_corrupt(rng, mf, 0.03),
            flag,
        )
        yield from [row] * rng.choice([1] * 8 + [2, 3])


def _generate_downloads(rng: random.Random):
    def generate_csv_cell(site: str, day: date) -> str:
        return (
            (_format_wide_cell(rng, _simulate_mole_fraction(rng, site, day)) or "")
            .replace(",", ";")
            .strip("\n")
        )

    sites = ["edge", "low", "east", "south"]
    downloaded_at = datetime(2025, 8, 1, 12)
    for gas in ("XFC21", "XFC21", "XFC21", "007", "Both"):
        generate_value = (
            generate_csv_cell if gas == "007" else partial(_simulate_mole_fraction, rng)
        )
        lines = ["# made up", "", "site,date,mf,sd,lat"]
        lines += [
            f"{site},{day},{generate_value(site, day)},1.,{SITE_COORDINATES[site][0]}"
            for site in sites
            for day in _months_since(2022)
            if rng.random() > 0.01
        ]
        lines += [
            lines[5],
            " edge,2023-01-01,.5,,",
            ",2023-01-01,1,1,1",
            ",2023-13-01,1,1,1",
            " ",
        ]
        lines += [
            "edge,2023-01-02,1,1,1",
            "edge,0000-01-01,1,1,1",
            "#",
            "edge,2023-01-01,1",
            'a"b,2023-1-01,,,',
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        yield gas, "msd", downloaded_at, line_ending.join(lines) + rng.choice(
            [line_ending, ""]
        )
    for gas in ("Both", "Both", "Wide", "Wide"):
        columns = [
            s + suffix
            for s in [*sites, rng.choice(["nh", "new site"])]
            for suffix in ("", "_sd")
        ]
        columns = rng.sample(
            [*columns, "Global", "NH_sd", "Programs"], len(columns) + 3
        )
        lines = [",".join(["date", *columns]), "2023-02-01,cut"]
        for day in [*_months_since(2022), date(2023, 1, 1), date(2023, 1, 1)]:
            lines.append(
                ",".join(
                    [str(day), *(generate_csv_cell(column, day) for column in columns)]
                )
            )
        yield gas, "combined", downloaded_at - timedelta(
            days=rng.randint(0, 1)
        ), "\r\n".join(lines)

    next_day = downloaded_at + timedelta(days=1)
    for body in (None, "", "#\n\n", "site,date,mf,sd\n", "\ufeffsite,date,mf,sd,lat\n"):
        yield "XFC21", "msd", next_day, body
    for header in (
        "date,a",
        "date,a_sd",
        "a,a_sd,date",
        "date,a,a_sd,a",
        "date,,_sd",
        "date,a_sd,a_sd_sd",
    ):
        yield "Both", "combined", next_day, f"{header}\n2023-01-01,1\n"
    yield "Wide", "combined", next_day, "date,Global\n2023-01-01,1\n"
    yield "Both", "msd", next_day, "site,date,mf,sd,lat"
    yield "XFC21", "other", next_day, "site,date,mf,sd,lat\nedge,2023-01-01,1,1,1\n"
