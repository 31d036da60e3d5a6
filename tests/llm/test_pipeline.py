import random

import pytest

import corpus_pipeline
from seriesmill.llm.queries import SCHEMAS
from seriesmill.llm.token_files import read_token_files
from seriesmill.scratch import materialize
from tests.llm.support import documents, random_text, tokenizer_path
from tests.support import make_df


def write_table(spark, data_dir, name: str, rows: list[tuple]) -> None:
    make_df(spark, SCHEMAS[name], rows).write.parquet(str(data_dir / f"{name}.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    # "grawlix" is a placeholder for a toxic term.
    texts = [random_text(rng, 80) + " grawlix" * 4 * (n < 60) for n in range(300)]
    benchmark_text = random_text(rng, 30)
    texts += [
        texts[100],
        f"{texts[101]} more",
        f"{random_text(rng, 50)} {benchmark_text}",
        None,
        "",
        random_text(rng, 20_000),
    ]
    rows = [
        (n, text, None, ["web", "web", "web", "web", "books", None][n % 6], None)
        for n, text in enumerate(texts)
    ]
    write_table(
        spark, tmp_path, "labels", [(n, None, int(n < 60)) for n in range(10, 300)]
    )
    write_table(spark, tmp_path, "benchmark", [(1, benchmark_text)])

    docs = input_docs = documents(
        spark,
        [*rows, rows[102], (None, "no id", None, "web", None)],
        SCHEMAS["documents"],
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == input_docs.columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["toxicity"] == sorted([-1, 102, *range(60, 306)])
    assert ids_by_stage["near_dedup"] == [-1, *range(60, 300), *range(302, 306)]
    assert ids_by_stage["decontamination"] == [-1, *range(60, 300), *range(303, 306)]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"]) and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])
    assert ids_by_stage["token_files"] == ids_by_stage["mixing"]


def test_pipeline_handles_empty_input_and_retains_only_last_two_scratch_tables(
    spark, tmp_path, scratch
):
    for name in SCHEMAS:
        write_table(spark, tmp_path, name, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
    assert sorted(path.name.partition("-")[0] for path in scratch.iterdir()) == [
        "rows",
        "rows",
        "tokens",
    ]


def test_cli_writes_token_files_cleans_scratch_and_rejects_existing_output(
    spark, tmp_path, scratch
):
    rng = random.Random(2)
    texts = [random_text(rng, 40) for _ in range(20)]
    write_table(
        spark,
        tmp_path,
        "documents",
        [(n, text, None, "web", None) for n, text in enumerate(texts * 2)],
    )
    write_table(spark, tmp_path, "labels", [])
    write_table(spark, tmp_path, "benchmark", [])
    output_args = [
        "--output",
        str(tmp_path / "tokens"),
        "--tokenizer",
        tokenizer_path(),
        "--end-id",
        "1",
    ]

    corpus_pipeline.main(["--data", str(tmp_path), *output_args])
    doc_ids = [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path / "tokens")).collect()
    ]
    assert sorted(doc_ids) == list(range(20))
    assert list(scratch.iterdir()) == []
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(["--data", str(tmp_path / "never read"), *output_args])
