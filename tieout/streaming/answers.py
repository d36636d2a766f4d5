"""Answer questions from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.written_dates import parse_single_dates
from tieout.operators.answers import with_reports
from tieout.operators.questions import DEFAULT_YEAR
from tieout.sales import DATE_COLUMN
from tieout.sources.filesystem import escape_glob
from tieout.streaming.runner import build_large_state_settings, start

_ANSWER_SCHEMA = f"request_id bigint, {DATE_COLUMN} date, status string, report string"


def start_answer_stream(
    requests: DataFrame,
    reports: DataFrame,
    store: str,
    interval: str | None = None,
    state_partitions: int | None = None,
    default_year: int = DEFAULT_YEAR,
) -> StreamingQuery:
    """Append one answer per request and requested date, using ``reports`` from ``build_report_lookup``.

    Requests are deduplicated by ID. The state holds only IDs and never expires, so duplicates are dropped however
    late they arrive. Spark's file sink commits each batch exactly once.
    """
    days = parse_single_dates(F.col("text"), default_year).alias("days")
    unique_requests = requests.select(
        F.col("request_id").cast("bigint"), days
    ).dropDuplicates(["request_id"])
    answers = with_reports(
        unique_requests.select(
            "request_id", F.explode_outer("days").alias(DATE_COLUMN)
        ),
        reports,
    )
    writer = answers.writeStream.format("parquet").option("path", f"{store}/answers")
    return start(
        requests.sparkSession,
        writer,
        store,
        interval,
        build_large_state_settings(state_partitions),
    )


def read_answers(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_ANSWER_SCHEMA).parquet(escape_glob(f"{store}/answers"))
