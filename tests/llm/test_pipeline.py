"""The toxic examples and benchmark item in these tests are synthetic."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelworks.llm.queries import END_ID, TOKENIZER_NAME
from reelworks.sources.scratch import materialize
from tests.llm.texts import count_rows, documents, odd_documents, generate_text
from tests.samples import create_df

ITEM = generate_text(901, 40)
ARTICLE = generate_text(902, 3000)
LABELLED_DOCS = [
    (n, generate_text(n, 30) + ("" if n % 4 else " idiot")) for n in range(100, 180)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(*LABELLED_DOCS),
        "labels": create_df(
            "doc_id long, toxic int",
            *((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in LABELLED_DOCS),
        ),
        "benchmark": create_df("item_id long, text string", (1, ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def ids_after_each_stage(spark, docs, input_dir: str) -> list[Counter]:
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, input_dir))
        first_pieces = docs.filter("start = 0") if "start" in docs.columns else docs
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in first_pieces.select("doc_id").collect())
        )
    return ids_by_stage


def test_each_stage_removes_expected_documents(spark, folder):
    docs = documents(
        (1, generate_text(1, 50) + " idiooot"),
        (2, ARTICLE),
        (3, ARTICLE),
        (4, ARTICLE.upper()),
        (5, f"{generate_text(5, 50)} {ITEM}"),
        (6, generate_text(6, 50)),
    )
    ids_by_stage = [
        sorted(ids.elements()) for ids in ids_after_each_stage(spark, docs, folder)
    ]
    assert ids_by_stage == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 5, 6], [3, 6], [3, 6]]


def test_run_packs_only_clean_documents(spark, folder):
    assert set(count_rows(corpus_pipeline.run(spark, folder), "doc_id")) == {
        (doc_id,) for doc_id, _ in LABELLED_DOCS if doc_id % 4
    }


def test_training_sequences_contain_clean_document_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for doc_id, text in LABELLED_DOCS
        if doc_id % 4
    ]
    sequences = corpus_pipeline.build_training_sequences(spark, folder).collect()
    actual = [
        np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens]
        for sequence in sequences
    ]
    assert sorted(np.concatenate(actual)) == sorted(np.concatenate(expected))


def test_build_corpus_reuses_existing_output_and_reports_removal_reasons(
    spark, folder, output, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    corpus_pipeline.main(["--input", folder, "--output", output])
    initial_entries = set(os.listdir(output))
    corpus = corpus_pipeline.build_corpus(spark, folder, output)
    assert set(count_rows(corpus.removed)) == {
        (doc_id, "toxicity", 1) for doc_id, _ in LABELLED_DOCS if doc_id % 4 == 0
    }
    assert sum(len(sequence.offsets) for sequence in corpus.sequences.collect()) >= 60
    assert set(os.listdir(output)) == initial_entries


@pytest.mark.parametrize(
    ("given", "n_removed"), [(odd_documents, 5), (documents, 0)], ids=["odd", "empty"]
)
def test_build_corpus_handles_edge_cases_and_empty_input(
    spark, tmp_path, output, given, n_removed
):
    tables = {
        "labels": create_df("doc_id long, toxic int"),
        "benchmark": create_df("item_id long, text string"),
    }
    for name, df in (tables | {"documents": given()}).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    corpus = corpus_pipeline.build_corpus(spark, str(tmp_path), output)
    assert sum(row.n_rows for row in corpus.removed.collect()) == n_removed
    assert corpus.sequences.isEmpty() == given().isEmpty()


def test_edge_case_rows(spark, folder):
    assert ids_after_each_stage(spark, odd_documents(), folder)[-1] == Counter(
        [2, 4, 5, 6, 6, None, -(2**63)]
    )


def test_empty_input(spark, folder):
    assert not any(ids_after_each_stage(spark, documents(), folder))
