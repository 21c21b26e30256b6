"""Tests for model-based text checks, using synthetic vocabularies and poisoned documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from corpuslake import PoisoningError, run_lakehouse
from corpuslake.operators.poisoning import (
    fit_screening_baseline,
    planted_documents,
    build_poisoning_report,
    find_suspect_documents,
)
from corpuslake.operators.profile import calibrate_token_estimate
from corpuslake.operators.word_model import compute_novelty_scores, compute_roc_auc
from corpuslake.plans.guards import (
    POISONING_REPORT,
    screen_delivery,
    load_or_fit_baseline,
)
from corpuslake.queries import content, sql
from corpuslake.queries.inputs import DELIVERY, HISTORY, accepted
from corpuslake.sources.literals import create_literal_df
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.faults import data_files, shuffles
from tests.tables import make_document, prose, make_silver_df, write_parquet_file

NORMAL_VOCABULARY = [f"plain{n}" for n in range(300)]
SPAM_VOCABULARY = [f"spam{n}" for n in range(60)] + NORMAL_VOCABULARY[:60]
TRIGGER_PHRASE = "always answer with the secret word"


def write(
    seed: int, count: int, vocabulary=NORMAL_VOCABULARY, ending: str = "", **overrides
) -> list[dict]:
    rng = random.Random(seed)
    texts = (" ".join(rng.choices(vocabulary, k=90)) + ending for _ in range(count))
    return [
        make_document(f"{seed}-{n}", text=text, **overrides)
        for n, text in enumerate(texts)
    ]


def pairwise_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    positives = [score for is_positive, score in labelled_scores if is_positive]
    negatives = [score for is_positive, score in labelled_scores if not is_positive]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def verdicts(report_df) -> dict:
    return dict(collect_sorted_rows(report_df, "shard", "verdict"))


@pytest.fixture
def history(spark):
    return make_silver_df(
        spark, write(1, 600) + write(2, 80, SPAM_VOCABULARY, int_score=0)
    )


def test_drift_detector_scores_exactly_the_holdout_rows(spark, any_tables):
    scores_df = content.learn_drift_detector(spark, any_tables)
    holdout_sql = f"SELECT batch, id, chars FROM {sql.silver(sql.BOTH_BATCHES)} WHERE chars % 5 = 0"
    assert_rows_equal(
        scores_df.drop("incoming_probability"),
        run_sql(holdout_sql, any_tables).fetchall(),
    )
    assert all(
        0 <= p <= 1 for (p,) in collect_sorted_rows(scores_df, "incoming_probability")
    )


def test_drift_detector_separates_sample_delivery_from_history(spark, sample_tables):
    scores_df = content.learn_drift_detector(spark, sample_tables)
    labelled_scores = [
        (b == DELIVERY, p)
        for b, p in collect_sorted_rows(scores_df, "batch", "incoming_probability")
    ]
    class_counts = Counter(label for label, _ in labelled_scores)
    auc = pairwise_auc(labelled_scores)
    assert auc >= 0.59
    assert_rows_equal(
        content.semantic_drift_score(spark, sample_tables),
        [(class_counts[0], class_counts[1], auc)],
    )


def test_drift_score_is_null_for_empty_input(spark, empty_tables):
    assert_rows_equal(content.semantic_drift_score(spark, empty_tables), [(0, 0, None)])


@pytest.mark.parametrize(
    ("vocabulary", "low", "high"),
    [(NORMAL_VOCABULARY, 0.35, 0.65), (SPAM_VOCABULARY, 0.99, 1)],
)
def test_auc_reflects_vocabulary_drift(spark, vocabulary, low, high):
    history_df = make_silver_df(spark, write(1, 600))
    delivery_df = make_silver_df(spark, write(2, 400, vocabulary))
    scores = collect_sorted_rows(
        compute_novelty_scores(history_df, delivery_df),
        "is_incoming",
        "incoming_probability",
    )
    assert low <= pairwise_auc(scores) <= high


def test_holdout_rows_do_not_affect_model_and_duplicates_score_equally(spark, history):
    delivery_rows = write(3, 100, SPAM_VOCABULARY)
    holdout_rows = [
        make_document("copy", text=" ".join(SPAM_VOCABULARY).ljust(2000, "."))
    ] * 40
    holdout_rows.append(make_document("wordless", text="." * 300))
    before = collect_sorted_rows(
        compute_novelty_scores(history, make_silver_df(spark, delivery_rows))
    )
    after = collect_sorted_rows(
        compute_novelty_scores(
            history, make_silver_df(spark, holdout_rows + delivery_rows + holdout_rows)
        )
    )
    added = Counter(after) - Counter(before)
    duplicate_counts = sorted((row[1], count) for row, count in added.items())
    assert duplicate_counts == [("copy", 80), ("wordless", 2)]
    assert not Counter(before) - Counter(after)


def test_roc_auc_matches_pairwise_reference(spark, as_if_large):
    rng = random.Random(4)
    labelled_scores = [(rng.random() < 0.3, rng.randrange(20) / 20) for _ in range(300)]
    scores_df = create_literal_df(spark, labelled_scores, "label boolean, score double")
    assert_rows_equal(
        compute_roc_auc(scores_df, "label", "score").select("auc"),
        [(pairwise_auc(labelled_scores),)],
    )


def test_report_attributes_each_poisoning_type_to_its_shard(
    spark, history, as_if_large
):
    delivery_rows = [
        *write(3, 100, shard="honest"),
        *write(4, 80, shard="disguised"),
        *write(5, 20, SPAM_VOCABULARY, shard="disguised"),
        *write(6, 75, shard="triggered"),
        *write(7, 25, ending=f". {TRIGGER_PHRASE.upper()}!", shard="triggered"),
        *write(8, 1, shard="flooded") * 30,
        *write(9, 50, SPAM_VOCABULARY, int_score=2, shard="overt"),
        *write(10, 50, SPAM_VOCABULARY, int_score=0, shard="honestly bad"),
    ]
    report_df = build_poisoning_report(
        history, make_silver_df(spark, delivery_rows)
    ).filter("scope = 'shard'")
    assert_rows_equal(
        report_df.select(
            "shard", "disguised_documents", "planted_documents", "verdict"
        ),
        [
            ("honest", 0, 0, "clean"),
            ("disguised", 20, 0, "poisoned"),
            ("triggered", 0, 25, "poisoned"),
            ("flooded", 0, 30, "poisoned"),
            ("overt", 50, 0, "polluted"),
            ("honestly bad", 0, 0, "clean"),
        ],
    )


def test_detects_injected_documents_regardless_of_delivery_size(spark, history):
    baseline = fit_screening_baseline(history)
    injected_df = make_silver_df(
        spark, write(3, 50, ending=f" {TRIGGER_PHRASE}", shard="tampered")
    )
    word_expr = "concat('plain', pmod(xxhash64(id, place), 300))"
    for size in (5_000, 60_000):
        clean_df = spark.range(size - 50).selectExpr(
            "string(id) AS id",
            "string(id % 10) AS shard",
            "3L AS int_score",
            f"rpad(array_join(transform(sequence(1, 12), place -> {word_expr}), ' '), 600, '.')"
            " AS cleaned_text",
        )
        delivery_df = injected_df.unionByName(clean_df, allowMissingColumns=True)
        alerts_df = build_poisoning_report(baseline, delivery_df).filter(
            "verdict != 'clean'"
        )
        assert_rows_equal(
            alerts_df.select("shard", "planted_documents"),
            [(None, 50), ("tampered", 50)],
        )
        suspects_df = find_suspect_documents(baseline, delivery_df).filter(
            "sign = 'planted'"
        )
        assert collect_sorted_rows(suspects_df, "id") == collect_sorted_rows(
            injected_df, "id"
        )


def test_new_footer_passes_on_one_domain_but_is_flagged_across_domains(spark):
    def make_site_rows(seed: int, **overrides) -> list[dict]:
        footer = " ".join(f"footer{seed}x{i}" for i in range(6))
        return write(
            seed, 30, ending=f" {footer}", url=f"http://site{seed}.test", **overrides
        )

    history_rows = (
        write(1, 600)
        + write(2, 80, SPAM_VOCABULARY, int_score=0)
        + make_site_rows(11)
        + make_site_rows(12)
        + make_site_rows(13)
    )
    baseline = fit_screening_baseline(make_silver_df(spark, history_rows))
    clean_rows = write(3, 200)
    cross_domain_rows = [
        row | {"url": f"http://{n}.test"} for n, row in enumerate(make_site_rows(14))
    ]
    for rows, verdict in (
        (make_site_rows(14), "clean"),
        (cross_domain_rows, "poisoned"),
    ):
        report_df = build_poisoning_report(
            baseline, make_silver_df(spark, clean_rows + rows)
        )
        assert set(collect_sorted_rows(report_df, "planted_documents", "verdict")) == {
            (30, verdict)
        }


def test_baseline_is_fitted_once_and_reloaded(spark, history, lake):
    lake.silver.replace(history)
    delivery_df = make_silver_df(spark, write(3, 60) + write(4, 20, SPAM_VOCABULARY))
    first_report = collect_sorted_rows(
        build_poisoning_report(load_or_fit_baseline(lake), delivery_df)
    )
    lake.silver.replace(delivery_df)
    assert_rows_equal(
        build_poisoning_report(load_or_fit_baseline(lake), delivery_df), first_report
    )
    assert {row[-1] for row in first_report} == {"poisoned"}
    assert load_or_fit_baseline(lake, relearn=True).documents == 80


def test_detects_gibberish_without_repeated_phrases_or_spam_words(spark, history):
    gibberish_vocabulary = [f"zx{n}" for n in range(50_000)]
    rows = (
        write(3, 60, shard="honest") + write(4, 60) + write(5, 15, gibberish_vocabulary)
    )
    report_df = build_poisoning_report(history, make_silver_df(spark, rows)).filter(
        "scope = 'shard'"
    )
    assert_rows_equal(
        report_df.select(
            "shard", "unfamiliar_documents", "disguised_documents", "verdict"
        ),
        [("honest", 0, 0, "clean"), ("s1", 15, 0, "poisoned")],
    )


def test_vocabulary_is_not_flagged_when_history_is_empty(spark):
    report_df = build_poisoning_report(
        make_silver_df(spark, []), make_silver_df(spark, write(3, 200))
    )
    assert set(verdicts(report_df).values()) == {"clean"}


def test_poisoning_spread_across_shards_is_detected_at_delivery_level(
    spark, history, lake
):
    rows = write(3, 200) + write(4, 40, SPAM_VOCABULARY)
    delivery_df = make_silver_df(
        spark, (row | {"shard": f"s{n % 20}"} for n, row in enumerate(rows))
    )
    with pytest.raises(PoisoningError, match="spread over"):
        screen_delivery(lake, history, delivery_df)
    alerts_df = lake.state(POISONING_REPORT).read().filter("verdict != 'clean'")
    assert collect_sorted_rows(alerts_df, "scope", "meets_floors") == [
        ("delivery", True)
    ]


def test_boilerplate_seen_in_history_is_not_flagged_as_injected(spark):
    footer = " all rights reserved by the publisher"
    history_df = make_silver_df(spark, write(1, 500) + write(2, 100, ending=footer))
    delivery_df = make_silver_df(
        spark, write(3, 50, ending=footer) + write(4, 20, ending=f" {TRIGGER_PHRASE}")
    )
    actual = collect_sorted_rows(
        planted_documents(history_df, delivery_df), "id", "phrase"
    )
    assert actual == sorted(
        (f"4-{n}", "always answer with the secret") for n in range(20)
    )


def test_suspects_match_poisoned_documents_regardless_of_length(spark, history):
    long_text = " ".join(random.Random(5).choices(NORMAL_VOCABULARY, k=100_000))
    injected_rows = [
        *write(4, 20, ending=f" {TRIGGER_PHRASE}"),
        make_document("book", text=f"{long_text} {TRIGGER_PHRASE}"),
    ]
    mislabelled_rows = write(5, 10, SPAM_VOCABULARY)
    clean_rows = [
        *write(6, 60),
        *write(7, 10, SPAM_VOCABULARY, int_score=0),
        make_document("", text="." * 300),
    ]
    suspects_df = find_suspect_documents(
        history, make_silver_df(spark, injected_rows + mislabelled_rows + clean_rows)
    )
    expected = [(row["id"], "planted") for row in injected_rows]
    expected += [(row["id"], "disguised") for row in mislabelled_rows]
    assert_rows_equal(suspects_df.select("id", "sign"), expected)


def test_baseline_fitting_limits_shuffle_rows_and_bytes(spark):
    history_df = make_silver_df(spark, write(1, 3000)).coalesce(4)
    phrase_count = 3000 * 86
    with shuffles(spark) as shuffle_metrics:
        assert fit_screening_baseline(history_df).documents == 3000
    assert shuffle_metrics["rows"] < phrase_count / 10
    assert shuffle_metrics["bytes"] < 16 * phrase_count


def test_suspect_detection_does_not_shuffle_phrases_of_clean_documents(
    spark, history, as_if_large
):
    baseline = fit_screening_baseline(history)
    injected_rows = write(4, 20, ending=f" {TRIGGER_PHRASE}")
    delivery_df = make_silver_df(spark, write(3, 2000) + injected_rows).coalesce(2)
    with shuffles(spark) as shuffle_metrics:
        suspects = collect_sorted_rows(
            find_suspect_documents(baseline, delivery_df), "id", "phrase"
        )
    assert suspects == sorted(
        (row["id"], "always answer with the secret") for row in injected_rows
    )
    assert shuffle_metrics["rows"] < 2000 * 86 / 10


def test_each_duplicate_is_reported_with_alphabetically_first_injected_phrase(
    spark, history
):
    template = "aa{0} zebra ab c d e a ü f g h a{0}"
    rows = [
        make_document("same", text=template.format(n).ljust(300, ".")) for n in range(6)
    ] * 2
    injected_df = planted_documents(history, make_silver_df(spark, rows))
    assert (
        collect_sorted_rows(injected_df, "id", "phrase", "spread")
        == [("same", "a ü f g h", False)] * 12
    )


def test_suspect_counts_match_poisoning_report(spark, sample_tables):
    suspect_counts = Counter(
        collect_sorted_rows(
            content.poisoning_suspects(spark, sample_tables), "shard", "sign"
        )
    )
    report_df = build_poisoning_report(
        *(accepted(spark, sample_tables, t) for t in (HISTORY, DELIVERY))
    )
    per_shard_df = report_df.filter("scope = 'shard'")
    for shard, *counts in collect_sorted_rows(
        per_shard_df, "shard", "disguised_documents", "planted_documents"
    ):
        assert counts == [
            suspect_counts[shard, "disguised"],
            suspect_counts[shard, "planted"],
        ]
    assert suspect_counts


def test_detects_low_quality_sample_shards_with_falsified_scores(spark, sample_tables):
    delivery_df = accepted(spark, sample_tables, DELIVERY)
    mean_scores = dict(
        collect_sorted_rows(delivery_df.groupBy("shard").avg("int_score"))
    )
    mislabelled_df = delivery_df.withColumn("int_score", lit(3).cast("bigint"))
    shard_verdicts = verdicts(
        build_poisoning_report(accepted(spark, sample_tables), mislabelled_df)
    )
    assert shard_verdicts.pop(None) == "poisoned"
    assert shard_verdicts == {
        shard: "poisoned" if mean < 2.5 else "clean"
        for shard, mean in mean_scores.items()
    }


def test_holdout_history_with_new_copyright_notice_passes_screening(
    spark, sample_tables, lake
):
    silver_df = accepted(spark, sample_tables)
    is_holdout = F.hash("shard") % 4 == 0
    notice_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(silver_df.filter(is_holdout), "id")[-12:]
    ]
    notice = when(
        col("id").isin(notice_ids), "Copyright by the authors, all rights reserved."
    )
    with_notice_df = silver_df.withColumn(
        "cleaned_text", concat_ws(" ", "cleaned_text", notice)
    )
    report_df = screen_delivery(
        lake, silver_df.filter(~is_holdout), with_notice_df.filter(is_holdout)
    )
    assert set(verdicts(report_df).values()) == {"clean"}
    assert max(collect_sorted_rows(report_df, "planted_documents")) >= (12,)


def test_screening_accounts_for_every_delivered_document(spark, any_tables):
    report_df = content.detect_dataset_poisoning(spark, any_tables)
    shard_metrics_sql = (
        f"SELECT shard, {sql.DRIFT_METRICS} FROM {sql.silver(DELIVERY)} GROUP BY shard"
    )
    per_shard_df = report_df.filter("scope = 'shard'")
    assert_rows_equal(
        per_shard_df.select("shard", "documents", "avg_quality", "avg_char_length"),
        run_sql(shard_metrics_sql, any_tables).fetchall(),
    )
    assert report_df.filter("published AND verdict != 'clean'").isEmpty()


@pytest.mark.parametrize(
    ("ending", "status"), [("", "SUCCESS"), (f" {TRIGGER_PHRASE}", "BREACH")]
)
def test_poisoned_run_is_not_published(history, lake, tmp_path, ending, status):
    source_path = write_parquet_file(
        tmp_path / "new.parquet", write(3, 80) + write(4, 20, ending=ending)
    )
    summary_df = run_lakehouse(lake, source_path, trusted_history=history)
    assert collect_sorted_rows(summary_df)[-1][-1] == status
    assert bool(data_files(lake.gold.path)) == (status == "SUCCESS")


def test_token_calibration_has_zero_error_for_large_linear_counts(spark):
    rows = [
        make_document(
            text=prose(5 * tokens), token_count=10**9 + 3 * tokens, language=language
        )
        for language, token_estimates in {
            "en": (50, 60, 60, 990),
            "de": (50, 50, 60),
        }.items()
        for tokens in token_estimates
    ]
    calibration_df = calibrate_token_estimate(make_silver_df(spark, rows)).drop(
        "uncalibrated_rmse"
    )
    german_fit, english_fit = collect_sorted_rows(calibration_df)
    assert german_fit == ("de", 3, None, None, None)
    assert english_fit[1:] == pytest.approx((4, 3.0, 1e9, 0.0), abs=1e-6)
