"""Tests that exports overwrite the previous export and leave unrelated data intact."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from seriesmill.sinks.exports import replace_copy
from tests.support import collect_sorted_tuples


def test_file_export_applies_format_options(spark, tmp_path):
    for n_rows in (5, 2):
        assert (
            replace_copy(
                spark.range(n_rows), str(tmp_path), "ids", "csv", {"header": "true"}
            )
            == n_rows
        )
    assert collect_sorted_tuples(
        spark.read.csv(str(tmp_path / "ids"), header=True), "id"
    ) == [("0",), ("1",)]


def test_file_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "ids").mkdir()
    (tmp_path / "ids/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_copy(spark.range(1), str(tmp_path), "ids", "parquet", {})
    assert (tmp_path / "ids/notes.txt").read_text() == "keep"


def test_catalog_export_overwrites_table(spark):
    spark.sql("create schema if not exists reporting")
    for n_rows in (5, 2):
        assert (
            replace_copy(spark.range(n_rows), "reporting", "ids", "catalog", {})
            == n_rows
        )
    assert collect_sorted_tuples(spark.table("reporting.ids")) == [(0,), (1,)]


def test_connector_export_writes_target_table_in_overwrite_mode(spark, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, options: dict, overwrite: bool):
            self.options, self.overwrite = options, overwrite

        def write(self, rows) -> WriterCommitMessage:
            recorded_call = [
                self.options["path"],
                self.overwrite,
                [row.id for row in rows],
            ]
            Path(self.options["receipt"]).write_text(json.dumps(recorded_call))
            return WriterCommitMessage()

    class Recorder(DataSource):
        def writer(self, schema, overwrite: bool) -> RecordingWriter:
            return RecordingWriter(dict(self.options), overwrite)

    spark.dataSource.register(Recorder)
    options = {"receipt": str(tmp_path / "receipt")}
    assert (
        replace_copy(spark.range(2).coalesce(1), "dataset", "ids", "Recorder", options)
        == 2
    )
    assert json.loads((tmp_path / "receipt").read_text()) == [
        "dataset.ids",
        True,
        [0, 1],
    ]
