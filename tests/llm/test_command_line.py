from seriesmill.llm.__main__ import main
from seriesmill.llm.queries import SCHEMAS
from seriesmill.llm.token_files import read_token_files
from tests.llm.support import DOCS_SCHEMA, tokenizer_path
from tests.support import make_df, collect_sorted_tuples


def test_writes_report_and_token_files_to_output_path(spark, tmp_path):
    make_df(spark, DOCS_SCHEMA, [(1, "cat dog"), (2, "dog, cat")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["fingerprints", f"--data={tmp_path}", f"--output={tmp_path}/report"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report").groupBy("fingerprint").count(), "count"
    ) == [(2,)]

    options = [f"--tokenizer={tokenizer_path()}", "--end-id=1"]
    main(["token_files", f"--data={tmp_path}", f"--output={tmp_path}/tokens", *options])
    assert collect_sorted_tuples(
        read_token_files(spark, f"{tmp_path}/tokens"), "start", "n_tokens"
    ) == [(0, 3), (3, 4)]


def test_reports_licenses_for_files_table(spark, tmp_path):
    files = [
        (1, "repo/LICENSE", "MIT License"),
        (2, "repo/src/a.py", "code"),
        (3, "other/b.py", "code"),
    ]
    make_df(spark, SCHEMAS["files"], files).write.parquet(
        str(tmp_path / "files.parquet")
    )
    main(["licenses", f"--data={tmp_path}", f"--output={tmp_path}/report"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report"), "doc_id", "license"
    ) == [(1, "MIT"), (2, "MIT"), (3, None)]
