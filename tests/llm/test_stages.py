"""All texts in these tests are synthetic, and one stage fails intentionally."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from reelworks.llm import cli
from reelworks.llm.stages import apply_stages, count_removed_rows, resume_stages
from reelworks.sources.files import Folder
from reelworks.sources.scratch import materialize
from tests.llm.texts import count_rows, documents

ROWS = [(1, "a"), (2, None), (3, "b"), (3, "b"), (3, "b"), (None, None), (None, "c")]
NOT_NULL_STAGE = "not_null", lambda spark, docs, folder: materialize(docs).filter(
    "text IS NOT NULL"
)
DISTINCT_STAGE = "distinct", lambda spark, docs, folder: materialize(docs).distinct()


def fail(spark, docs, folder):
    return docs.selectExpr(
        "doc_id", "string(raise_error('stopped on purpose')) AS text"
    )


def test_keeps_only_final_result_in_scratch_directory(spark, tmp_path, monkeypatch):
    # Use an isolated directory, since other applications may share the session's checkpoint root.
    monkeypatch.setattr(
        "reelworks.sources.scratch.checkpoint_root", lambda spark: str(tmp_path)
    )
    scratch_dir = Folder(spark, str(tmp_path))
    paths_before = set(scratch_dir.glob("*"))
    result = apply_stages([NOT_NULL_STAGE, DISTINCT_STAGE], documents(*ROWS), "")
    assert count_rows(result) == {(1, "a"): 1, (3, "b"): 1, (None, "c"): 1}
    assert len(set(scratch_dir.glob("*")) - paths_before) == 1


def test_failed_run_resumes_after_last_completed_stage(spark, output):
    docs = materialize(documents(*ROWS))
    with pytest.raises(SparkRuntimeException, match="stopped on purpose"):
        resume_stages([NOT_NULL_STAGE, ("distinct", fail)], docs, "", output)
    resume_stages([("not_null", fail), DISTINCT_STAGE], docs, "", output)
    results = resume_stages([("not_null", fail), ("distinct", fail)], docs, "", output)
    assert count_rows(results["distinct"]) == {(1, "a"): 1, (3, "b"): 1, (None, "c"): 1}
    assert set(count_rows(count_removed_rows(docs, results))) == {
        (2, "not_null", 1),
        (None, "not_null", 1),
        (3, "distinct", 2),
    }


def test_resume_rejects_changed_inputs_or_stages_and_preserves_output(spark, output):
    docs = materialize(documents(*ROWS))
    resume_stages([NOT_NULL_STAGE], docs, "", output)
    paths_before = set(Path(output).rglob("*"))
    for stage, input_df in [
        (DISTINCT_STAGE, docs),
        (NOT_NULL_STAGE, materialize(documents())),
    ]:
        with pytest.raises(ValueError, match="choose a new folder"):
            resume_stages([stage], input_df, "", output)
    assert set(Path(output).rglob("*")) == paths_before


def test_resumes_from_empty_stage_output(spark, output):
    docs = materialize(documents())
    resume_stages([NOT_NULL_STAGE], docs, "", output)
    result = resume_stages([NOT_NULL_STAGE, DISTINCT_STAGE], docs, "", output)[
        "distinct"
    ]
    assert (result.columns, result.count()) == (docs.columns, 0)


def test_cli_runs_job_and_saves_output(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    documents((1, "same"), (2, "same")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    cli.main(["exact_duplicates", "--input", str(tmp_path), "--save", output])
    assert set(count_rows(spark.read.parquet(output), "doc_id", "keep_id")) == {
        (1, 2),
        (2, 2),
    }
