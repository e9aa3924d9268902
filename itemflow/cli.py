"""Run a batch job, a streaming job or a ready-made query from the command line."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs import exports, requests, seeding, upkeep
from itemflow.queries.catalog import all_queries
from itemflow.session import build_session
from itemflow.sources.item_table import scan_items
from itemflow.sources.tables import write_table
from itemflow.streaming.counts import HourlyUpdatesStream, StatusTotalsStream
from itemflow.streaming.faults import FaultFollowUpStream, OpenFaultStream
from itemflow.streaming.items import PutAndUpdateStream, SeedStream, StatusUpdateStream
from itemflow.streaming.requests import CreateRequestStream, UpdateRequestStream
from itemflow.streaming.service import ServiceStream
from itemflow.streaming.sessions import SessionStream

JOBS = (
    seeding.load_seeds,
    seeding.load_seeds_resumably,
    seeding.seed_update_and_export,
    seeding.assess_loader_runs,
    seeding.back_up_items,
    requests.throttle_requests,
    requests.split_gateway_traffic,
    requests.check_create_requests,
    requests.check_update_requests,
    requests.fetch_items,
    requests.update_items,
    requests.create_items,
    requests.create_and_store_items,
    requests.replay_requests,
    requests.answer_lists,
    requests.read_list_answer,
    requests.save_key_screen,
    requests.screen_fetch_requests,
    exports.list_and_export,
    exports.export_envelopes,
    exports.list_recently_changed,
    exports.export_daily_deltas,
    exports.export_status_history,
    upkeep.check_puts,
    upkeep.apply_puts,
    upkeep.save_with_defaults,
    upkeep.rebuild_items,
    upkeep.retry_updates,
    upkeep.restore_items,
    upkeep.compact_update_log,
    upkeep.merge_stage_tables,
)

STREAMS = {
    "status_updates": StatusUpdateStream,
    "puts_and_updates": PutAndUpdateStream,
    "seed_documents": SeedStream,
    "update_requests": UpdateRequestStream,
    "create_requests": CreateRequestStream,
    "status_totals": StatusTotalsStream,
    "hourly_updates": HourlyUpdatesStream,
    "open_faults": OpenFaultStream,
    "update_bursts": SessionStream,
    "fault_follow_up": FaultFollowUpStream,
    "whole_service": ServiceStream,
}

# A parameter that takes the item table as a DataFrame is given as its location.
_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    DataFrame: str,
}


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    """A job's parameters after the session."""
    return list(inspect.signature(target).parameters.values())[1:]


def _add_command(commands, name: str, target: Callable) -> argparse.ArgumentParser:
    """A subcommand whose options and help come from the signature and docstring of ``target``."""
    description = inspect.getdoc(target)
    command = commands.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    command.set_defaults(target=target)
    for parameter in _get_job_parameters(target):
        kind = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        required = parameter.default is parameter.empty
        command.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_ARG_PARSERS.get(kind, kind),
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    return command


def build_parser() -> argparse.ArgumentParser:
    """The parser for ``job NAME``, ``query NAME`` and ``stream NAME``."""
    parser = argparse.ArgumentParser(prog="itemflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    kinds = parser.add_subparsers(dest="kind", required=True)

    def commands_of(kind: str, purpose: str):
        return kinds.add_parser(kind, help=purpose).add_subparsers(
            metavar="NAME", required=True
        )

    for commands, targets in (
        (commands_of("job", "run a batch job from locations to locations"), JOBS),
        (
            commands_of("query", "run a ready-made query over a data folder"),
            all_queries(),
        ),
    ):
        for target in targets:
            command = _add_command(commands, target.__name__, target)
            command.add_argument(
                "--save-to",
                help="write the result to this new Parquet folder instead of showing it",
            )

    commands = commands_of("stream", "start or resume a streaming job")
    for name, job in STREAMS.items():
        command = _add_command(commands, name, job)
        command.add_argument(
            "--sources",
            nargs=len(job.feeds),
            metavar=job.feeds,
            required=True,
            help="inbox folders",
        )
        command.add_argument(
            "--checkpoint", required=True, help="folder for the saved progress"
        )
        command.add_argument(
            "--every", help="keep running with this interval, such as '5 minutes'"
        )
        command.add_argument("--files-per-batch", type=int)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry out a parsed command line."""
    arguments = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.target)
    }
    if options.kind == "stream":
        if "items" in arguments:
            arguments["items"] = scan_items(spark, arguments["items"])
        pace = {"every": options.every, "files_per_batch": options.files_per_batch}
        query = options.target(spark, **arguments).follow(
            *options.sources, checkpoint=options.checkpoint, **pace
        )
        query.awaitTermination()
    elif (result := options.target(spark, **arguments)) is not None:
        if options.save_to:
            write_table(result, options.save_to)
        else:
            result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, then start Spark and run it."""
    options = build_parser().parse_args(argv)
    run(build_session(options.master), options)
