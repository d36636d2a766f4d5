"""Check on Spark that daily source extracts agree with the table loaded from them."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tieout.jobs import JOBS
from tieout.models.chat import chat_answers
from tieout.models.chat_client import ChatEndpoint
from tieout.operators.answers import build_result_payload
from tieout.operators.folder import reconcile_day
from tieout.operators.reports import day_reports
from tieout.operators.totals import ERROR, MATCH, MISMATCH
from tieout.session import build_session
from tieout.sources.tables import create_local_df
from tieout.streaming.arrivals import reconcile_on_arrival

# Exit codes 1 and 2 are reserved for unhandled exceptions and usage errors.
EXIT_CODES = {MATCH: 0, MISMATCH: 3, ERROR: 4}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:29}{job.__doc__.splitlines()[0]}")
        return 0
    if (
        options.command == "run"
        and options.store
        and "store" not in inspect.signature(JOBS[options.job]).parameters
    ):
        parser.error(f"{options.job} takes no --store; use --out to keep its result")
    return options.action(spark or build_session(), options) or 0


def _run_check_day(spark: SparkSession, options: argparse.Namespace) -> int:
    result = reconcile_day(spark, options.token, options.folder, options.table)
    if options.json or options.page:
        print(build_result_payload(result, options.token, options.page))
    else:
        print(day_reports(result).first().report)
    return EXIT_CODES[result.summary.first().status]


def _run_ask(spark: SparkSession, options: argparse.Namespace) -> None:
    now = datetime.now()
    request_df = create_local_df(
        spark,
        [(1, now, options.question)],
        "request_id int, asked_at timestamp_ntz, text string",
    )
    endpoint = ChatEndpoint.from_session(spark)
    print(
        chat_answers(
            request_df,
            options.folder,
            options.table,
            endpoint,
            options.year or now.year,
        )
        .first()
        .answer
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    reconcile_on_arrival(
        spark, options.folder, options.table, options.store, options.every
    ).awaitTermination()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = JOBS[options.job](
        spark, options.data, **({"store": options.store} if options.store else {})
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--folder", required=True, help="the folder in which the CSV extracts land"
    )
    input_parser.add_argument(
        "--table",
        required=True,
        help="the processed table: a catalog name, or parquet.`<path>`",
    )

    day_parser = subparsers.add_parser(
        "day",
        parents=[input_parser],
        help="reconcile one day; exit 3 on a mismatch, 4 on an error",
    )
    day_parser.add_argument("token", help="the day as yyMMdd")
    day_parser.add_argument(
        "--json",
        action="store_true",
        help="print the assistant's JSON instead of a report",
    )
    day_parser.add_argument(
        "--page",
        type=int,
        help="print the JSON with only this page of the mismatched orders",
    )
    day_parser.set_defaults(action=_run_check_day)

    ask_parser = subparsers.add_parser(
        "ask", parents=[input_parser], help="answer a question in plain words"
    )
    ask_parser.add_argument("question")
    ask_parser.add_argument(
        "--year",
        type=int,
        help="the year of dates that state none; by default the current one",
    )
    ask_parser.set_defaults(action=_run_ask)

    watch_parser = subparsers.add_parser(
        "watch", parents=[input_parser], help="reconcile extracts as they land"
    )
    watch_parser.add_argument(
        "--store", required=True, help="the folder for the results and the checkpoint"
    )
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    watch_parser.set_defaults(action=_run_watch)

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of input tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--store", help="the folder in which the job keeps its tables between runs"
    )
    run_parser.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run_parser.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
