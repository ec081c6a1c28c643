"""Test each corpus pipeline stage, and check that every query handles empty input tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split
from wicketflow.llm import queries
from wicketflow.llm.__main__ import main
from wicketflow.runtime import run_concurrently
from wicketflow.storage import read_table

_SCHEMA = "doc_id long, text string, source string"
_ORIGINAL = generate_text("original", 400)
_ROWS = [
    *((n, generate_text(n), "ab"[n % 2]) for n in range(40)),
    (100, _ORIGINAL, "a"),
    (101, _ORIGINAL, "b"),
    (102, f"Edited {_ORIGINAL}", None),
    (103, "### ".join(generate_text("junk").split()), "a"),
    (104, f"{generate_text('own')}\n{_ORIGINAL.splitlines()[0]}", "a"),
    *((*row, None) for row in EDGE_CASE_ROWS),
]
_ALL_IDS = Counter(doc_id for doc_id, *_ in _ROWS)
_WORDLESS_DOC_IDS = [9001, 9002, 9003, None]


@pytest.fixture(scope="module")
def outputs(session, tmp_path_factory):
    """Return the output of each stage, and of the full pipeline, on the same edge-case corpus."""
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    input_df = documents(session, _ROWS, _SCHEMA).withColumns(extra_columns)
    input_df.write.parquet(f"{input_dir}/documents.parquet")
    docs_df = read_table(session, input_dir, "documents")
    stages = dict(
        corpus_pipeline.STAGES,
        all=lambda spark, _, source: corpus_pipeline.run(spark, source),
    )

    def run_stage(name: str):
        result_df = stages[name](session, docs_df, input_dir)
        assert name in ("packing", "all") or result_df.dtypes == docs_df.dtypes
        return result_df.collect()

    return dict(zip(stages, run_concurrently(session, run_stage, stages)))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [103, 9004, 9005, 9006, -(2**63), *_WORDLESS_DOC_IDS]),
        ("line_dedup", [101, 102, 9005, 9008, *_WORDLESS_DOC_IDS]),
        ("near_dedup", [101, 102, 9005, 9008]),
    ],
)
def test_filter_stage_drops_only_expected_documents(outputs, stage, dropped):
    assert Counter(row.doc_id for row in outputs[stage]) == _ALL_IDS - Counter(dropped)


def test_stages_preserve_other_columns_and_recompute_n_chars(outputs):
    assert [row.text for row in outputs["line_dedup"] if row.doc_id == 104] == [
        generate_text("own")
    ]
    for stage in ("quality_rules", "line_dedup", "source_mixing"):
        assert all(row.n_chars == len(row.text) for row in outputs[stage])
        assert {(row.kept, row.size, row.rest) for row in outputs[stage]} == {
            ("clash",) * 3
        }


def test_mixing_upsamples_small_sources_and_downsamples_large_source(outputs):
    def count_words(rows) -> int:
        return sum(len(split(text)) for _, text, *_ in rows)

    assert count_words(outputs["source_mixing"]) == count_words(_ROWS)
    assert sum(row.doc_id == 100 for row in outputs["source_mixing"]) == 3


def test_packing_keeps_all_input_and_pipeline_packs_only_retained_documents(outputs):
    assert (
        Counter(chunk.doc_id for chunk in outputs["packing"] if chunk.start == 0)
        == _ALL_IDS
    )
    packed_ids = {chunk.doc_id for chunk in outputs["all"]}
    assert (
        {*range(40), 100, 104, 9007}
        <= packed_ids
        <= {*range(40), 100, 104, 9007, 9008, None}
    )


def test_every_query_returns_no_rows_for_empty_input(session, tables, tmp_path):
    for name in ("documents", "embeddings", "labels"):
        read_table(session, tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    documents(session, [], "doc_id long, grade long").write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    jobs = [*queries.JOBS, corpus_pipeline.run]
    results = run_concurrently(
        session, lambda job: job(session, str(tmp_path)).collect(), jobs
    )
    assert results == [[]] * len(jobs)


def test_cli_writes_job_output(session, tmp_path):
    documents(session, [(1, generate_text(1)), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "quality_verdicts",
            "--source",
            str(tmp_path),
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )
    output_df = session.read.parquet(f"{tmp_path}/verdicts").select("doc_id", "kept")
    assert sorted(output_df.collect()) == [(1, True), (2, False)]
