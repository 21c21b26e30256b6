"""Tests for incremental updates to the silver, dead-letter and gold tables."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from corpuslake import RefineOptions, SchemaError, build_gold, gate, refine, start_run
from corpuslake.plans.gold import merge_into_gold, initialize_totals
from corpuslake.plans.recovery import repair_dead_letters, replay_dead_letters
from corpuslake.plans.updates import apply_score_revisions
from corpuslake.plans.upsert import upsert
from corpuslake.schemas import BRONZE, DEAD_LETTERS, SCORE_REVISIONS
from corpuslake.sources import ParquetFolder, VersionedTable
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.faults import (
    SimulatedCrash,
    data_files,
    kill,
    shuffles,
    get_current_file_sizes,
)
from tests.tables import (
    DRIFTED_SCHEMA,
    LANDED_AT,
    make_document,
    make_df,
    prose,
    make_silver_df,
    write_parquet_file,
)

LATER = LANDED_AT + timedelta(days=1)


def make_revisions_df(spark, **scores):
    rows = [
        {"id": id, "int_score": score, "scored_at": LANDED_AT}
        for id, score in scores.items()
    ]
    return make_df(spark, rows, SCORE_REVISIONS)


def make_dead_letter(id, run_id=1, rejected_at=LANDED_AT, **overrides):
    return make_document(
        id, run_id=run_id, rejected_at=rejected_at, rejection_reason="any", **overrides
    )


@pytest.mark.parametrize("order", ["ab", "baab"])
def test_silver_upserts_are_order_independent_and_idempotent(spark, lake, order):
    batches = {
        "a": [
            make_document("x", crawled_at=LATER, int_score=1),
            make_document("y", crawled_at=None),
        ],
        "b": [
            make_document("x", crawled_at=LANDED_AT, int_score=5),
            make_document("y", crawled_at=LANDED_AT, int_score=2),
            make_document("y", crawled_at=LATER, int_score=9),
            make_document("z"),
        ],
    }
    for name in order:
        upsert(lake, make_df(spark, batches[name]))
    assert collect_sorted_rows(lake.silver.read(), "id", "int_score") == [
        ("x", 1),
        ("y", 2),
        ("z", 3),
    ]
    assert collect_sorted_rows(lake.dead_letters.read(), "int_score") == [
        (9,)
    ] * order.count("b")


def test_upsert_of_new_ids_does_not_rewrite_files(spark, lake):
    upsert(lake, make_df(spark, [make_document("a")]))
    sizes_before = get_current_file_sizes(lake.silver)
    upsert(lake, make_df(spark, [make_document("b")]))
    assert sizes_before.items() <= get_current_file_sizes(lake.silver).items()


def test_noop_upserts_do_not_rewrite_files(spark, lake):
    existing_rows = [make_document(id, crawled_at=LATER) for id in "abc"]
    tied_row = make_document("a", crawled_at=LATER, text=prose(600).upper())
    upsert(lake, make_df(spark, [*existing_rows, tied_row]))
    mtimes_before = data_files(lake.silver.path)
    invalid_rows = [
        make_document(id, crawled_at=LATER + timedelta(1), int_score=9) for id in "abc"
    ]
    for batch in (
        invalid_rows,
        [make_document("b", crawled_at=LANDED_AT), tied_row],
        [*existing_rows, tied_row],
    ):
        upsert(lake, make_df(spark, batch))
        assert data_files(lake.silver.path) == mtimes_before
    assert get_current_file_sizes(lake.silver).keys() == mtimes_before.keys()

    upsert(lake, make_df(spark, [tied_row | {"text": "z" * 300}]))
    assert collect_sorted_rows(lake.silver.read().filter("id = 'a'"), "text") == [
        ("z" * 300,)
    ]


def test_updates_do_not_rewrite_or_shuffle_text_in_unaffected_partitions(
    spark, lake, as_if_large
):
    rng = random.Random(1)
    incoming_df = make_df(
        spark,
        [make_document(f"d{n}", text=rng.randbytes(5000).hex()) for n in range(200)],
    )
    with shuffles(spark) as initial_shuffle:
        upsert(lake, incoming_df)
    with shuffles(spark) as rerun_shuffle:
        upsert(lake, incoming_df)
    assert rerun_shuffle["bytes"] < 2.1 * initial_shuffle["bytes"]

    for update in (
        lambda: upsert(lake, make_df(spark, [make_document("d7", crawled_at=LATER)])),
        lambda: apply_score_revisions(lake, make_revisions_df(spark, d8=5)),
    ):
        sizes_before = get_current_file_sizes(lake.silver)
        with shuffles(spark) as update_shuffle:
            update()
        rewritten_partitions = {
            file.parent
            for file in sizes_before.keys() - get_current_file_sizes(lake.silver).keys()
        }
        assert (
            len({file.parent for file in sizes_before}) >= 4
            and len(rewritten_partitions) == 1
        )
        assert update_shuffle["bytes"] < 0.4 * initial_shuffle["bytes"]
    assert lake.silver.read().count() == 200


def test_upsert_rejects_mismatched_types_unless_conformed(spark, lake, tmp_path):
    upsert(lake, make_df(spark, [make_document("7")]))
    file = write_parquet_file(
        tmp_path / "drifted.parquet", [make_document(7, int_score="+5")], DRIFTED_SCHEMA
    )
    with pytest.raises(SchemaError):
        upsert(lake, spark.read.parquet(file))
    upsert(lake, spark.read.parquet(file), RefineOptions(conform_to=BRONZE))
    assert collect_sorted_rows(lake.silver.read(), "id", "int_score") == [("7", 5)]


def test_interrupted_upsert_leaves_silver_unchanged_until_retried(
    spark, lake, monkeypatch
):
    upsert(lake, make_df(spark, [make_document("a"), make_document("b")]).coalesce(1))
    incoming_df = make_df(
        spark,
        [make_document("a", int_score=5), make_document("c"), make_document(None)],
    )
    run = start_run(lake)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(VersionedTable, "commit", kill)
        upsert(lake, incoming_df, run=run)
    assert collect_sorted_rows(lake.silver.read(), "id", "int_score") == [
        ("a", 3),
        ("b", 3),
    ]

    upsert(lake, incoming_df, run=run)
    assert collect_sorted_rows(lake.silver.read(), "id", "int_score") == [
        ("a", 5),
        ("b", 3),
        ("c", 3),
    ]
    assert lake.dead_letters.read().count() == 1


def test_upsert_requires_version_ordering_columns(spark, lake):
    with pytest.raises(SchemaError, match="crawled_at"):
        upsert(lake, make_df(spark, [make_document()]).drop("crawled_at"))
    assert not data_files(lake.root)


@pytest.fixture
def scored(spark, lake):
    lake.bronze.replace(make_df(spark, [make_document(id) for id in "aabcde"]))
    refine(lake)
    return lake


def test_score_revisions_update_and_remove_rows_idempotently(spark, scored):
    revisions_df = make_revisions_df(spark, a=5, b=None, c=6, d=3, unknown=1)
    result = apply_score_revisions(scored, revisions_df)
    assert (result.accepted, result.rejected) == (2, 2)
    assert_rows_equal(
        scored.silver.read().select("id", "int_score", "original_score"),
        [("a", 5, 3), ("a", 5, 3), ("d", 3, None), ("e", 3, None)],
    )
    assert collect_sorted_rows(scored.dead_letters.read(), "id", "int_score") == [
        ("b", None),
        ("c", 6),
    ]

    mtimes_before = data_files(scored.root)
    assert apply_score_revisions(scored, revisions_df) is None
    assert data_files(scored.root) == mtimes_before


def test_second_revision_preserves_original_score(spark, scored):
    for score in (5, 1):
        apply_score_revisions(scored, make_revisions_df(spark, e=score))
    revised_df = scored.silver.read().filter("id = 'e'")
    assert collect_sorted_rows(revised_df, "int_score", "original_score") == [(1, 3)]


def test_interrupted_revision_does_not_lose_or_duplicate_rejected_rows(
    spark, scored, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(VersionedTable, "commit", kill)
        apply_score_revisions(scored, make_revisions_df(spark, b=9))
    apply_score_revisions(scored, make_revisions_df(spark, b=9))
    assert_rows_equal(scored.refined("id").filter("id = 'b'"), [("b", "dlq")])


def test_dead_letter_replay_only_appends_to_silver(spark, lake):
    lake.silver.replace(make_silver_df(spark, [make_document("known")]))
    dead_letters = [
        make_dead_letter(id, int_score=None) for id in ("known", "rescored", "hopeless")
    ]
    lake.dead_letters.replace(
        make_df(spark, [*dead_letters, make_dead_letter("fine")], DEAD_LETTERS)
    )
    mtimes_before = data_files(lake.root)
    columns = lake.silver.read().columns
    revisions_df = make_revisions_df(spark, known=5, rescored=4)

    recovered_df = replay_dead_letters(lake, revisions_df)
    assert collect_sorted_rows(recovered_df, "id", "revised") == [
        ("fine", False),
        ("rescored", True),
    ]
    assert replay_dead_letters(lake, revisions_df).isEmpty()
    silver_df = lake.silver.read()
    assert collect_sorted_rows(silver_df, "id", "int_score") == [
        ("fine", 3),
        ("known", 3),
        ("rescored", 4),
    ]
    assert (
        silver_df.columns == columns
        and mtimes_before.items() <= data_files(lake.root).items()
    )
    assert ("hopeless",) in collect_sorted_rows(lake.dead_letters.read(), "id")


def test_dead_letter_repair_keeps_all_rows_from_latest_write_per_run(
    spark, lake, tmp_path
):
    latest_rows = [
        make_dead_letter(id, rejected_at=LATER) for id in ("a", "a", None)
    ] + [make_dead_letter("a", 2)]
    stale_rows = [make_dead_letter("a"), make_dead_letter("b")]
    lake.dead_letters.replace(make_df(spark, stale_rows + latest_rows, DEAD_LETTERS))
    repaired_once, repaired_twice = (
        ParquetFolder(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    repair_dead_letters(lake.dead_letters, repaired_once.path)
    repair_dead_letters(repaired_once, repaired_twice.path)
    expected = collect_sorted_rows(make_df(spark, latest_rows, DEAD_LETTERS))
    assert (
        collect_sorted_rows(repaired_once.read())
        == collect_sorted_rows(repaired_twice.read())
        == expected
    )
    assert lake.dead_letters.read().count() == 6
    with pytest.raises(ValueError, match="overlaps"):
        repair_dead_letters(repaired_once, f"{repaired_once.path}/inside")


def make_domains_df(spark, shard: str, domains: str):
    return make_df(
        spark,
        [make_document(url=f"http://{domain}", shard=shard) for domain in domains],
    )


def test_gold_merge_adds_and_removes_domains(spark, lake):
    merge_into_gold(lake, make_domains_df(spark, "s1", "aab"))
    merge_into_gold(lake, make_domains_df(spark, "s2", "bcc"))
    assert collect_sorted_rows(lake.gold.read(), "domain", "total_documents") == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
    ]
    merge_into_gold(lake, make_domains_df(spark, "s1", "ac"))
    assert collect_sorted_rows(lake.gold.read(), "domain", "total_documents") == [
        ("c", 3)
    ]


def test_gold_merge_initializes_totals_from_silver(spark, lake):
    lake.silver.replace(gate(make_domains_df(spark, "s1", "aab")).accepted)
    merge_into_gold(lake, make_domains_df(spark, "s2", "b"))
    assert collect_sorted_rows(lake.gold.read(), "domain", "total_documents") == [
        ("a", 2),
        ("b", 2),
    ]

    lake.silver.replace(gate(make_domains_df(spark, "s3", "c")).accepted)
    initialize_totals(lake)
    merge_into_gold(lake, make_domains_df(spark, "s4", "ac"))
    assert collect_sorted_rows(lake.gold.read(), "domain", "total_documents") == [
        ("c", 2)
    ]


def test_gold_merge_recovers_from_crash_between_table_writes(spark, lake, monkeypatch):
    merge_into_gold(lake, make_domains_df(spark, "s1", "aa"))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(VersionedTable, "replace", kill)
        merge_into_gold(lake, make_domains_df(spark, "s1", "bb"))
    merge_into_gold(lake, make_domains_df(spark, "s1", "bb"))
    assert collect_sorted_rows(lake.gold.read(), "domain", "total_documents") == [
        ("b", 2)
    ]


def test_gold_is_sorted_by_domain_size_descending(spark, lake, as_if_large):
    urls = [None, "http://b", "http://a", "http://c", "http://c"] * 2
    lake.silver.replace(make_silver_df(spark, [make_document(url=url) for url in urls]))
    assert build_gold(lake) == 4
    gold_table = pq.read_table(sorted(data_files(lake.gold.path)))
    assert gold_table["domain"].to_pylist() == ["c", "a", "b", None]
