"""Model training and scoring jobs that use a chronological split of the historical data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import timestamp_ntz_lit
from tieout.models.extract_size import forecast_sizes
from tieout.models.intent import label_requests, score_intent, train_intent
from tieout.models.risk import label_items, score_risk, train_risk
from tieout.sales import DATE_COLUMN
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.tables import InputTables


def request_intent_model(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    score_from: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Train and save a reconciliation intent classifier, then score messages from ``score_from`` onward."""
    tables = InputTables(spark, data_dir)
    requests_df = label_requests(
        tables.read("chat_requests"), tables.read("tool_calls")
    )
    in_scoring_period = F.col("asked_at") >= timestamp_ntz_lit(score_from)
    model = train_intent(requests_df.filter(~in_scoring_period))
    model.save(f"{store or create_scratch_folder(spark, 'intent')}/model")
    return score_intent(model, requests_df.filter(in_scoring_period)).select(
        "request_id", "label", "score", "predicted"
    )


def break_risk_model(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    score_from: date = date(2024, 6, 1),
) -> DataFrame:
    """Train and save a model that predicts incorrectly loaded items, then score items from ``score_from`` onward."""
    items_df = label_items(*InputTables(spark, data_dir).sides())
    in_scoring_period = F.col(DATE_COLUMN) >= score_from
    model = train_risk(items_df.filter(~in_scoring_period))
    model.save(f"{store or create_scratch_folder(spark, 'risk')}/model")
    return score_risk(model, items_df.filter(in_scoring_period))


def expected_extract_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's settled row count with a forecast from earlier days to detect truncated extracts."""
    tables = InputTables(spark, data_dir)
    return forecast_sizes(
        tables.read("extract_rows"), tables.read("extract_deliveries")
    )
