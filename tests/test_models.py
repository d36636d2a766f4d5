"""Tests for held-out model accuracy and data leakage. The chat messages in this module are synthetic."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import delivered, make_df, sold
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tieout.models.classifier import TermClassifier
from tieout.models.extract_size import forecast_sizes
from tieout.models.intent import score_intent, train_intent
from tieout.models.risk import score_risk, unloaded_items
from tieout.plans import learning
from tieout.sources.tables import InputTables, create_local_df


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.01")


def test_intent_model_meets_macro_recall_and_scores_new_messages_after_reload(
    spark, sample, tmp_path
):
    scored_pdf = (
        learning.request_intent_model(spark, sample, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert (scored_pdf.predicted == scored_pdf.label).groupby(
        scored_pdf.label
    ).mean().mean() >= 0.75

    texts = [
        "can you reconcile May 27",
        "CAN YOU Reconcile MAY 27",
        "who owns the loader?",
        None,
        "",
    ]
    messages_df = create_local_df(spark, enumerate(texts), "number int, text string")
    lower, upper, unrelated, null, empty = to_sorted_tuples(
        score_intent(TermClassifier.load(f"{tmp_path}/model"), messages_df)
    )
    assert lower[2:] == upper[2:] and null[2:] == empty[2:]
    assert (lower[3], unrelated[3]) == (1, 0)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([0, 0], 0), ([1], 1)])
def test_score_falls_back_to_positive_rate_when_a_class_is_missing(
    spark, tmp_path, labels, score
):
    train_intent(
        create_local_df(
            spark, [("hi", label) for label in labels], "text string, label int"
        )
    ).save(f"{tmp_path}/model")
    messages_df = make_df(
        spark, "chat_requests", [(1, 1, datetime(2024, 6, 1), "hello")]
    )
    assert score_intent(TermClassifier.load(f"{tmp_path}/model"), messages_df).first()[
        -2:
    ] == (score, score)


def test_risk_model_meets_minimum_auc_using_only_extract_features(
    spark, sample, tmp_path
):
    scored_table = learning.break_risk_model(spark, sample, str(tmp_path)).toArrow()
    scored_pdf = scored_table.to_pandas()
    positive_count = scored_pdf.label.sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.label == 1].mean() - (positive_count + 1) / 2
    ) / (len(scored_pdf) - positive_count)
    assert auc >= 0.6

    june_df = (
        InputTables(spark, sample)
        .read("extract_rows")
        .where(F.month("business_date") == 6)
    )
    saved_model = TermClassifier.load(f"{tmp_path}/model")
    assert_tables_equal(
        score_risk(saved_model, unloaded_items(june_df)),
        scored_table.drop_columns("label"),
    )


@pytest.mark.parametrize(
    ("job", "inputs", "outcomes", "earlier"),
    [
        (
            learning.request_intent_model,
            "chat_requests",
            "tool_calls",
            "request_id IN (SELECT request_id FROM chat_requests WHERE asked_at < '2024-05-01')",
        ),
        (
            learning.break_risk_model,
            "extract_rows",
            "processed_rows",
            "settlement_date < '2024-06-01'",
        ),
    ],
    ids=["intent", "risk"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_root, tmp_path, job, inputs, outcomes, earlier
):
    full_data_dir = str(sample_root / "sf0.001")
    for table, condition in ((inputs, "true"), (outcomes, earlier)):
        pq.write_table(
            run_sql(full_data_dir, f"FROM {table} WHERE {condition}"),
            tmp_path / f"{table}.parquet",
        )
    assert_tables_equal(
        job(spark, str(tmp_path)).drop("label"), job(spark, full_data_dir).drop("label")
    )


def test_size_forecast_median_error_is_within_twelve_percent(spark, sample):
    forecast_pdf = (
        learning.expected_extract_size(spark, sample)
        .where("settled_rows > 0")
        .toArrow()
        .to_pandas()
    )
    assert (
        (forecast_pdf.expected_rows - forecast_pdf.settled_rows).abs()
        / forecast_pdf.settled_rows
    ).median() <= 0.12


def test_size_forecast_captures_weekly_seasonality_and_ignores_outliers_and_current_day(
    spark,
):
    days = [
        date(2024, 1, 1) + timedelta(days=offset)
        for offset in range(56)
        if offset != 30
    ]
    baseline_sizes = {day: 40 if day.weekday() == 5 else 20 for day in days}
    sizes = baseline_sizes | {days[20]: 0, days[33]: 400, days[45]: 11, days[50]: 0}
    source_df = make_df(
        spark,
        "extract_rows",
        [row for day in days for row in sold("1,A,1,1;" * sizes[day], day)],
    )
    forecast = to_sorted_tuples(forecast_sizes(source_df, delivered(spark, *days)))[28:]
    assert all(expected == baseline_sizes[day] for day, _, expected, _ in forecast)
    assert [day for day, *_, too_small in forecast if too_small] == [days[45], days[50]]
