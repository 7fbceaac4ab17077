"""Run the jobs of a sales mart. Each command ends by itself and is safe to run again."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from tallymart.plans.capture import Catalogs
from tallymart.plans.mart import Mart, read_settings
from tallymart.queries import PACKAGES, get_all_queries, get_package_queries
from tallymart.runtime.session import get_or_create_session
from tallymart.sources.staging import StagingExport

Arguments = argparse.Namespace


def _build_mart(args: Arguments) -> Mart:
    settings = read_settings(args.settings) if args.settings else {"home": args.home}
    return Mart.at(get_or_create_session(), **settings)


def _read_catalogs(args: Arguments) -> Catalogs:
    read = get_or_create_session().read
    return Catalogs(read.parquet(args.customers), read.parquet(args.products))


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def setup(args: Arguments) -> None:
    """Create the log, the staging tables and the warehouse tables where they are missing."""
    mart = _build_mart(args)
    history = mart.spark.read.parquet(args.history) if args.history else None
    staged = StagingExport(mart.spark, args.staged) if args.staged else None
    print("created:", ", ".join(sorted(mart.setup(history, staged))) or "nothing")


def capture(args: Arguments) -> None:
    """Price, number and log the order files that are new, and publish their lines."""
    _build_mart(args).capture(args.orders, _read_catalogs(args))


def publish_changes(args: Arguments) -> None:
    """Turn a database change feed into messages on the sales topic."""
    _build_mart(args).publish_changes(args.feed, args.every)


def stage(args: Arguments) -> None:
    """Take the topic's new messages into the staging tables."""
    _build_mart(args).stage(args.every)


def repair(args: Arguments) -> None:
    """Stage the rejected messages that are only still wrapped or carry an ISO date."""
    _build_mart(args).repair().groupBy("outcome").count().show()


def load(args: Arguments) -> None:
    """Check the staging tables and refresh the warehouse from them."""
    _build_mart(args).load()


def refresh(args: Arguments) -> None:
    """Stage the new messages, then load the warehouse."""
    _build_mart(args).refresh()


def hourly(args: Arguments) -> None:
    """Run the whole chain: capture, publish, stage and load."""
    _build_mart(args).run_hourly_chain(args.orders, _read_catalogs(args))


def backfill(args: Arguments) -> None:
    """Rebuild the staging tables from the transaction log."""
    mart = _build_mart(args)
    mart.backfill(mart.spark.read.parquet(args.log) if args.log else None)


def compact(args: Arguments) -> None:
    """Rewrite staging to one row per key, and list the folders that may now expire."""
    staging = _build_mart(args).staging
    staging.compact()
    for path in staging.superseded():
        print(path)


def archive(args: Arguments) -> None:
    """Copy the topic's new records to the mart's archive."""
    _build_mart(args).archive(args.every)


def query(args: Arguments) -> None:
    """Run a job, audit, report or model on a data folder; show or write its result."""
    chosen = get_all_queries().get(args.name)
    if chosen is None:
        raise SystemExit(f"unknown query {args.name!r}; 'tallymart queries' lists them")
    if args.home and "home" not in inspect.signature(chosen).parameters:
        raise SystemExit(
            f"{args.name} keeps nothing between runs, so it takes no --home"
        )
    result = chosen(
        get_or_create_session(), args.data, **({"home": args.home} if args.home else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def queries(_: Arguments) -> None:
    """List everything that the query command can run."""
    for package in PACKAGES:
        print(package)
        for name, function in get_package_queries(package).items():
            print(f"  {name:<28}{_docstring_summary(function)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        text = _docstring_summary(action)
        command = commands.add_parser(name, help=text, description=text, parents=shared)
        command.set_defaults(action=action)
        return command

    mart, orders, endless = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    place = mart.add_mutually_exclusive_group(required=True)
    place.add_argument("--home", help="the folder that holds the whole mart")
    place.add_argument(
        "--settings", help="a TOML file naming the home and any external stores"
    )
    orders.add_argument(
        "--orders", required=True, help="where files of order lines arrive"
    )
    orders.add_argument("--customers", required=True, help="the customer catalog")
    orders.add_argument("--products", required=True, help="the product catalog")
    endless.add_argument(
        "--every", help="keep running, a batch every so often: '30 seconds'"
    )

    command = add(setup, mart)
    command.add_argument("--history", help="an existing transaction log to start from")
    command.add_argument(
        "--staged", help="a data folder with staging tables to start from"
    )
    add(capture, mart, orders)
    add(publish_changes, mart, endless).add_argument(
        "--feed", required=True, help="change events"
    )
    add(stage, mart, endless)
    add(repair, mart)
    add(load, mart)
    add(refresh, mart)
    add(hourly, mart, orders)
    add(backfill, mart).add_argument(
        "--log", help="a log to use instead of the mart's own"
    )
    add(compact, mart)
    add(archive, mart, endless)
    command = add(query)
    command.add_argument("name")
    command.add_argument(
        "--data", required=True, help="a folder of NAME.parquet input tables"
    )
    command.add_argument(
        "--home", help="where a job keeps its tables, to resume from later"
    )
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    add(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure is raised, so the process ends with a non-zero status."""
    args = _build_parser().parse_args(argv)
    args.action(args)
