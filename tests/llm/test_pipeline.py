"""Test the corpus pipeline on synthetic data with injected defects, and all jobs on empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from larder.cli import get_module_jobs
from larder.llm import jobs
from larder.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from larder.session import truncate_lineage
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, in_order, prose
from tests.support import append_input_file, collect_sorted_tuples

JOBS = get_module_jobs(jobs).values()


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    item, passage = prose(1, 25), prose(2, 60)
    clean = [(n, prose(1000 + n, 80, 300)) for n in range(100)]
    clean += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, prose(3, 30)),
        (0, prose(4, 100_000)),
    ]
    toxic = [(n, f"{prose(1000 + n, 80, 300)} nitwit") for n in range(100, 125)]
    duplicates = [
        (300, clean[1][1]),
        (301, replace_random_words(clean[2][1], 1, 1)),
        clean[3],
    ]
    with_passage = [(n, f"{prose(n, 70)}\n{passage} end{n}") for n in (400, 401)]
    without_passage = [(n, f"{prose(n, 70)}\nend{n}") for n in (400, 401)]
    repeats = [*with_passage, (402, passage)]
    contaminated = [(500, f"{prose(5, 50)} {replace_random_words(item, 1, 2)}")]
    rows = clean + toxic + duplicates + repeats + contaminated
    append_input_file(
        tmp_path,
        DOCUMENTS,
        [(n, text, None, "web", len(text or "")) for n, text in rows],
    )
    append_input_file(tmp_path, LABELS, [(n, int(n >= 100)) for n in range(120)])
    append_input_file(tmp_path, BENCHMARK, [(1, item)])

    conflicting_columns = (
        "score",
        "n_words",
        "repeats",
        "contaminated",
        "ids",
        "column_2",
    )
    docs = DOCUMENTS.read(spark, str(tmp_path)).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    input_dtypes = docs.dtypes
    expected_by_stage = [
        clean + rest
        for rest in (
            duplicates + repeats + contaminated,
            repeats + contaminated,
            without_passage + contaminated,
            without_passage,
        )
    ]
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(filters, expected_by_stage, strict=True):
        docs = truncate_lineage(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes, name
        assert collect_sorted_tuples(docs) == in_order(
            (n, text, None, "web", len(text or ""), *["mine"] * 6)
            for n, text in expected
        ), name
    encoded = collect_sorted_tuples(
        encode(spark, docs, str(tmp_path)), "doc_id", "round_trips"
    )
    assert encoded == in_order((n, True) for n, _ in clean + without_passage)


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    for source in (DOCUMENTS, LABELS, BENCHMARK, PAGES):
        append_input_file(tmp_path, source, [])
    assert job(spark, str(tmp_path)).collect() == []
