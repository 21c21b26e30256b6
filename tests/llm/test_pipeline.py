"""End-to-end test of the pipeline on the sample tables."""

from pathlib import Path

import corpus_pipeline
from corpuslake.llm.token_store import read_tokens
from corpuslake.sources.scratch import ensure_checkpoint_dir
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.test_queries import read


def test_each_stage_processes_previous_stage_output(
    spark, sample_tables, tmp_path, monkeypatch
):
    stage_inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs, *dirs):
            stage_inputs.append(collect_sorted_rows(docs, "doc_id", "text"))
            return stage(spark, docs, *dirs)

        return wrapper

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    stored_df = corpus_pipeline.run(spark, sample_tables, str(tmp_path / "tokens"))
    raw, filtered, deduped, decontaminated, mixed = stage_inputs

    labels = dict(read(sample_tables, "labels", "doc_id", "quality"))
    filtered_by_id = dict(filtered)
    label_matches = [
        (doc_id in filtered_by_id) == labels[doc_id]
        for doc_id, _ in raw
        if doc_id in labels
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)

    component_ids = {
        component_id for _, _, component_id in brute_force.classes(filtered, 5, "0.8")
    }
    assert deduped == [doc for doc in filtered if doc[0] in component_ids] and len(
        deduped
    ) < len(filtered)

    benchmark_items = read(sample_tables, "benchmark", "item_id", "text")
    contaminated_ids = {
        row[0]
        for row in brute_force.compute_contamination(deduped, benchmark_items, 13)
        if row[-1]
    }
    assert contaminated_ids and decontaminated == [
        doc for doc in deduped if doc[0] not in contaminated_ids
    ]

    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert [
        doc_id for _, doc_id in collect_sorted_rows(stored_df, "start", "doc_id")
    ] == [d for d, _ in mixed]
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == len(mixed)
    assert not list(Path(ensure_checkpoint_dir(spark)).glob("work-*"))
