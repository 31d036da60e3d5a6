"""Tests that Arrow batch sizes stay bounded when tasks read or write landing files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, length, lit, repeat

from seriesmill.session import size_capped
from seriesmill.sinks.landing import landed, write_files
from seriesmill.sources.landing_folder import read_landing

N_FILES, FILE_BYTES = 40, 500_000
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def n_large_batches(spark, monkeypatch):
    """Return an accumulator counting `mapInArrow` input and output batches larger than 4 MB."""
    large_batch_count = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def track_large_batches(batches):
        for batch in batches:
            large_batch_count.add(int(batch.nbytes > 4_000_000))
            yield batch

    def map_in_single_partition(df, func, schema):
        return original_map_in_arrow(
            df.coalesce(1),
            lambda batches: track_large_batches(func(track_large_batches(batches))),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_single_partition)
    return large_batch_count


def test_large_files_are_processed_in_bounded_batches(spark, landing, n_large_batches):
    path = format_string("raw/history/%d.json", "id")
    text = repeat(lit(" "), FILE_BYTES)
    files = spark.range(N_FILES).select(
        path.alias("file_path"), text.alias("file_text")
    )
    assert write_files(files, str(landing)) == N_FILES
    with landed(files, str(landing)) as paths:
        assert paths.count() == N_FILES
        assert spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None
    assert (
        read_landing(spark, str(landing)).agg(F.sum(length("file_text"))).first()[0]
        == N_FILES * FILE_BYTES
    )
    assert n_large_batches.value == 0


@pytest.mark.parametrize(("own", "in_force"), [("8MB", "2048"), ("1k", "1024")])
def test_overlapping_size_caps_only_lower_config_and_restore_it_on_last_exit(
    spark, own, in_force
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_CONF, own)
    first_cap, second_cap = (
        size_capped(session, MAX_BATCH_BYTES_CONF, 2048) for _ in range(2)
    )
    first_cap.__enter__()
    with second_cap:
        first_cap.__exit__(None, None, None)
        assert session.conf.get(MAX_BATCH_BYTES_CONF) == in_force
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == own
