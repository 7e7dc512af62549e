"""Check that streams restarted with new input produce the same output as an uninterrupted run."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    THROUGH_2022,
    month,
    make_network,
    obs,
    make_ramp_rows,
    sample,
    collect_sorted,
)
from tests.stops import stopping_after, stopping_before
from zonalis import Network
from zonalis.queries import SETTINGS, streams
from zonalis.sources.network import create_small_table
from zonalis.sources.tables import StoredTable
from zonalis.streaming import means, records, samples
from zonalis.streaming.feeds import read_feed, replay
from zonalis.streaming.sinks import ROCKSDB_STATE_CONFIG, handle_each_batch


class FileStreamSource:
    """A file-based streaming source in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, tmp_path: Path, name: str):
        self._spark = spark
        self._name = name
        self._path = tmp_path / "inbox"
        self._path.mkdir()

    def deliver(self, rows):
        if isinstance(rows, list):
            rows = create_small_table(self._spark, self._name, rows).toArrow()
        pq.write_table(rows, self._path / f"{len(list(self._path.iterdir()))}.parquet")
        schema = self._spark.read.parquet(str(self._path)).schema
        return read_feed(
            self._spark, self._name, str(self._path), schema, batch_bytes=1
        )


def split_into_thirds(input_dir, table_name):
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return [table.take(list(range(start, len(table), 3))) for start in range(3)]


def with_rules(job):
    return lambda feed, network, folder: job(feed, network.rules, folder, SETTINGS)


def alone(job):
    return lambda feed, network, folder: job(feed, folder)


JOBS = {
    "monthly": (
        "obs_long",
        with_rules(means.maintain_monthly_means),
        streams.STREAM_MONTHLY_MEANS_SQL,
    ),
    "annual": (
        "obs_long",
        with_rules(means.maintain_annual_means),
        streams.STREAM_ANNUAL_MEANS_SQL,
    ),
    "station_values": (
        "source_files",
        alone(records.maintain_current_downloads),
        streams.STREAM_SOURCE_FILES_SQL,
    ),
    "revised_months": (
        "obs_revisions",
        alone(records.maintain_revised_months),
        streams.STREAM_APPLY_REVISIONS_SQL,
    ),
    "fills": (
        "obs_wide",
        alone(records.maintain_fills),
        streams.STREAM_INTERPOLATE_SQL,
    ),
    "daily": (
        "air_samples",
        alone(samples.maintain_daily_means),
        streams.STREAM_DAILY_MEANS_SQL,
    ),
    "alerts": (
        "air_samples",
        lambda feed, network, folder: samples.raise_spike_alerts(
            feed, network["obs_long"], folder
        ),
        streams.STREAM_SPIKE_ALERTS_SQL,
    ),
    "runs": (
        "air_samples",
        alone(samples.maintain_instrument_runs),
        streams.STREAM_INSTRUMENT_RUNS_SQL,
    ),
}


@pytest.mark.parametrize(
    ("table", "stopping"),
    [
        *((table, stopping_after) for table in JOBS),
        ("annual", stopping_before),
        ("daily", stopping_before),
        ("alerts", stopping_before),
    ],
)
def test_restarted_stream_applies_each_batch_exactly_once(
    spark, awkward_dir, tmp_path, folder, table, stopping
):
    source_name, job, reference_sql = JOBS[table]
    network = Network(spark, awkward_dir)
    source = FileStreamSource(spark, tmp_path, source_name)
    first_batch, second_batch, third_batch = split_into_thirds(awkward_dir, source_name)
    source.deliver(first_batch)
    with stopping(table, "batch1"):
        job(source.deliver(second_batch), network, folder)
    result = job(source.deliver(third_batch), network, folder).read()
    expected = run_sql(reference_sql, awkward_dir)
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)


def test_redelivered_sample_raises_no_duplicate_alert(
    spark, awkward_dir, tmp_path, folder
):
    history_df = Network(spark, awkward_dir)["obs_long"]
    source = FileStreamSource(spark, tmp_path, "air_samples")
    all_samples = pq.read_table(f"{awkward_dir}/air_samples.parquet")
    samples.raise_spike_alerts(
        source.deliver(all_samples.slice(0, 700)), history_df, folder
    )
    alerts = samples.raise_spike_alerts(source.deliver(all_samples), None, folder)
    assert_same_rows(
        alerts.read().toArrow(), run_sql(streams.STREAM_SPIKE_ALERTS_SQL, awkward_dir)
    )


def test_malformed_downloads_are_quarantined_once(spark, tmp_path, folder):
    # Synthetic malformed files.
    file_contents = enumerate(["site,date,mf,sd,lat\ncut,line", "junk"])
    downloads = [
        (file_id, "G", "msd", datetime(2023, 1, 1), body)
        for file_id, body in file_contents
    ]
    source = FileStreamSource(spark, tmp_path, "source_files")
    source.deliver(downloads[:1])
    records.maintain_current_downloads(source.deliver(downloads), folder)
    quarantined_df = StoredTable(spark, f"{folder}/quarantine").read()
    assert collect_sorted(quarantined_df, "file_id", "reason") == [
        (0, "field_count"),
        (1, "bad_header"),
    ]


def test_annual_mean_is_emitted_when_complete_and_updated_by_late_data(
    spark, tmp_path, folder
):
    rules = make_network(spark).rules
    source = FileStreamSource(spark, tmp_path, "obs_long")
    year_rows = make_ramp_rows()[:48]
    results = []
    for batch in (year_rows[:-1], year_rows[-1:], [obs("hn", "2020-01", 1 + 96)]):
        table = means.maintain_annual_means(
            source.deliver(batch), rules, folder, THROUGH_2022
        )
        results += collect_sorted(
            table.read().filter("period = 'jul'"), "band_months", "global_mean"
        )
    assert results == [(47, None), (48, approx(6.5)), (48, approx(7.5))]


def test_late_reading_merges_two_instrument_runs(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path, "air_samples")
    initial_batch = [
        sample(1, "2024-01-01 00:00", 1),
        sample(2, "2024-01-01 05:00", None),
    ]
    assert (
        samples.maintain_instrument_runs(source.deliver(initial_batch), folder)
        .read()
        .count()
        == 2
    )
    late_batch = [sample(3, "2024-01-01 02:30", 1), initial_batch[0]]
    runs_df = samples.maintain_instrument_runs(
        source.deliver(late_batch), folder
    ).read()
    assert collect_sorted(runs_df) == [
        ("G", "hn", datetime(2024, 1, 1), datetime(2024, 1, 1, 5), 3, 2)
    ]


def test_late_observation_updates_interpolated_values(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path, "obs_wide")

    def ingest_and_collect_fills(values_by_month):
        rows = [
            ("G", month(day), raw_value, None)
            for day, raw_value in values_by_month.items()
        ]
        batch_df = spark.createDataFrame(
            rows, "gas string, date date, a string, a_sd string"
        )
        return collect_sorted(
            records.maintain_fills(source.deliver(batch_df.toArrow()), folder).read(),
            "mf",
        )

    assert ingest_and_collect_fills({"2020-01": "10", "2020-02": "nd"}) == []
    assert ingest_and_collect_fills({"2020-04": "101"}) == [(41,)]
    assert ingest_and_collect_fills({"2020-03": "130"}) == [(72,)]


def test_heavily_duplicated_sample_is_counted_once(spark, tmp_path, folder):
    rows = [sample(1, "2024-01-01 00:00", 1)] * 25_000 + [
        sample(2, "2024-01-01 00:00", 3)
    ]
    feed = FileStreamSource(spark, tmp_path, "air_samples").deliver(rows)
    assert collect_sorted(
        samples.maintain_daily_means(feed, folder).read(), "n", "mean_mf"
    ) == [(2, 2)]


def test_replay_delivers_all_rows_in_multiple_batches(spark, awkward_dir, folder):
    obs_df = Network(spark, awkward_dir)["obs_long"]
    batch_sizes = []
    feed = replay("obs_long", obs_df, f"{folder}/feed")
    handle_each_batch(
        feed, folder, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == obs_df.count()
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)
