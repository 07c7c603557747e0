"""Load, test and query the sequencing centre's warehouse."""

import fnmatch
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from seqledger import catalog
from seqledger.errors import WarehouseError
from seqledger.functions.sql import literal
from seqledger.jobs import (
    business,
    hubs,
    laboratory_reports,
    links,
    marts,
    nightly,
    object_reports,
    operations,
    quality,
    satellites,
    staging,
)
from seqledger.plans.arrival import ARRIVAL_PROGRESS
from seqledger.plans.load import Load
from seqledger.plans.warehouse import TEST_RESULTS, Upstream, Warehouse
from seqledger.quality.audit import LOAD_AUDIT
from seqledger.quality.checks import report_failures
from seqledger.search.index import PathIndex
from seqledger.search.similarity import PathVectors
from seqledger.session import build_session
from seqledger.sources.deliveries import Deliveries
from seqledger.sources.landing import land_changes
from seqledger.sources.objects import select_addresses
from seqledger.sources.schemas import FEEDS
from seqledger.sources.tables import Sources
from seqledger.streaming.objects import ObjectHubFollower, ObjectStateFollower
from seqledger.streaming.runs import LibraryRunFollower, WorkflowStatusFollower
from seqledger.streaming.samples import SampleEffectivityFollower
from seqledger.streaming.withdrawals import WithdrawalFollower
from seqledger.vault.hubs import HUB_OBJECT
from seqledger.vault.references import JOIN_INDEXES

log = logging.getLogger("seqledger")

JOB_MODULES = (
    staging,
    hubs,
    links,
    satellites,
    business,
    marts,
    nightly,
    operations,
    quality,
    object_reports,
    laboratory_reports,
)
JOBS = {
    name: function
    for module in JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAM_CONSUMERS = {
    follower.spec.name: follower
    for follower in (
        ObjectHubFollower,
        ObjectStateFollower,
        LibraryRunFollower,
        WorkflowStatusFollower,
        SampleEffectivityFollower,
        WithdrawalFollower,
    )
}
# The tables in which loads and tests keep their records.
OPERATIONAL_TABLES = (
    TEST_RESULTS,
    LOAD_AUDIT,
    ARRIVAL_PROGRESS,
    *(index.waiting for index in JOIN_INDEXES),
)


def build(arguments: Namespace) -> None:
    """Load everything that the sources hold into all models, and report failed tests."""
    catalog.build(_open_warehouse(arguments), arguments.run_time, arguments.legacy)


def run(arguments: Namespace) -> None:
    """Bring the selected models up to date, or rebuild them."""
    load = Load(
        arguments.run_time,
        legacy=arguments.legacy or arguments.legacy_only,
        active=not arguments.legacy_only,
        open_ended=arguments.open_ended,
        lookback=timedelta(days=arguments.lookback_days),
    )
    models = catalog.select(arguments.select)
    upstream = Upstream(arguments.upstream)
    _open_warehouse(arguments).run(
        models, load, upstream, arguments.full_refresh, arguments.audit
    )


def test(arguments: Namespace) -> int:
    """Run the selected models' data tests; the exit status is 1 if any finds rows."""
    results = _open_warehouse(arguments).test(catalog.select(arguments.select))
    failures = report_failures(results)
    log.info("%d of %d tests failed", len(failures), results.count())
    return 1 if failures else 0


def status(arguments: Namespace) -> None:
    """Show how far each selected model is loaded."""
    warehouse = _open_warehouse(arguments)
    for model in catalog.select(arguments.select):
        table = warehouse.table(model.table)
        progress = (
            (table.horizon() or "no active load") if table.exists() else "never loaded"
        )
        print(f"{model.table.name}: {progress}")


def changes(arguments: Namespace) -> None:
    """List the rows that loads inserted into a model or updated, and which columns they changed."""
    models = catalog.select([arguments.model])
    if len(models) > 1:
        raise WarehouseError(f"{arguments.model!r} matches more than one model")
    written = _open_warehouse(arguments).table(models[0].table).required().change_sets()
    _write_or_show(written.where(f"run_time >= {literal(arguments.since)}"), arguments)


def compact(arguments: Namespace) -> None:
    """Rewrite the selected models or followed tables, and list the folders no longer needed."""
    warehouse, specs = _open_warehouse(arguments), {}
    for name in arguments.select:
        followed = fnmatch.filter(STREAM_CONSUMERS, name)
        for follower in map(STREAM_CONSUMERS.get, followed):
            tables = follower(warehouse.spark, warehouse.folder).tables
            specs |= {table.spec.name: table.spec for table in tables}
        if not followed or fnmatch.filter(
            (model.table.name for model in catalog.MODELS), name
        ):
            specs |= {model.table.name: model.table for model in catalog.select([name])}
    waiting = [index.waiting for index in JOIN_INDEXES if index.table.name in specs]
    for folder in warehouse.compact([*specs.values(), *waiting]):
        print(folder)


def sql(arguments: Namespace) -> None:
    """Query the stored tables by name."""
    warehouse = _open_warehouse(arguments)
    warehouse.create_views(
        model.table for model in (*catalog.MODELS, *catalog.ON_DEMAND_MODELS)
    )
    warehouse.create_views(
        [
            *OPERATIONAL_TABLES,
            *(follower.spec for follower in STREAM_CONSUMERS.values()),
        ]
    )
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def land(arguments: Namespace) -> None:
    """Add a delivery of the file feed to its day folders, skipping what has landed before."""
    delivery = Sources(_get_or_create_session(), arguments.sources, verify=True).read(
        "object_changes"
    )
    land_changes(delivery, arguments.object_landing)


def deliver(arguments: Namespace) -> None:
    """Add a numbered delivery of each feed, for loads by arrival. Known changes are skipped."""
    sources = Sources(_get_or_create_session(), arguments.sources, verify=True)
    for feed in arguments.feeds:
        Deliveries(sources.spark, arguments.deliveries).land(feed, sources.read(feed))


def follow(arguments: Namespace) -> None:
    """Keep a table up to date from the files that land for its feed."""
    follower = STREAM_CONSUMERS[arguments.table](
        _get_or_create_session(), arguments.warehouse
    )
    follower.start(
        arguments.landing, arguments.every, arguments.files_per_batch
    ).awaitTermination()


def index(arguments: Namespace) -> None:
    """Index the paths of all objects in the warehouse, and learn their vectors."""
    objects = select_addresses(_open_warehouse(arguments).read(HUB_OBJECT))
    PathVectors.learn(PathIndex.build(objects, arguments.index))


def search(arguments: Namespace) -> None:
    """Find objects by the words in their paths."""
    exact = PathIndex(_get_or_create_session(), arguments.index)
    searcher = PathVectors(exact) if arguments.loose else exact
    _write_or_show(searcher.search(arguments.searches, arguments.limit), arguments)


def jobs(arguments: Namespace) -> None:
    """List the ready-made jobs and what each returns."""
    for name, function in JOBS.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def job(arguments: Namespace) -> None:
    """Run a ready-made job on a source folder."""
    chosen = JOBS[arguments.name]
    options = {
        name: value
        for name in ("at", "warehouse")
        if (value := getattr(arguments, name))
    }
    for name in options.keys() - inspect.signature(chosen).parameters.keys():
        raise WarehouseError(f"{arguments.name} does not take --{name}")
    _write_or_show(
        chosen(_get_or_create_session(), arguments.sources, **options), arguments
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 2 if the request is refused."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except WarehouseError as refusal:
        log.error("%s", refusal)
        return 2


def _build_parser() -> ArgumentParser:
    stored, loading, selecting, delivering = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    stored.set_defaults(sources="", object_landing=None, deliveries=None)
    loading.add_argument("--sources", required=True, help="folder of the source tables")
    loading.add_argument(
        "--object-landing", help="day folders to read the file feed from"
    )
    loading.add_argument("--deliveries", help="take the feeds from here, by arrival")
    loading.add_argument(
        "--run-time", required=True, type=utc_time, help="as 2025-05-01T00:00"
    )
    loading.add_argument(
        "--legacy", action="store_true", help="also read the retired sources"
    )
    selecting.add_argument(
        "select", nargs="*", default=["*"], help="models, layers or patterns"
    )
    delivering.add_argument(
        "--output", help="new folder for the result; otherwise it is shown"
    )

    parser = ArgumentParser(prog="seqledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], int | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        text = command.__doc__
        own = commands.add_parser(
            command.__name__, parents=shared, help=text, description=text
        )
        own.set_defaults(command=command)
        return own

    add(build, stored, loading)
    options = add(run, stored, loading, selecting)
    options.add_argument(
        "--full-refresh", action="store_true", help="discard the load history"
    )
    options.add_argument(
        "--legacy-only", action="store_true", help="read only retired sources"
    )
    options.add_argument(
        "--open-ended", action="store_true", help="take rows after the run time"
    )
    options.add_argument(
        "--lookback-days", type=float, default=0, help="days to read again"
    )
    options.add_argument(
        "--audit", action="store_true", help="count nulls and unlisted values"
    )
    options.add_argument(
        "--upstream", choices=[way.value for way in Upstream], default="load"
    )
    for command in (test, status, compact):
        add(command, stored, selecting)
    add(sql, stored, delivering).add_argument("statement")
    options = add(changes, stored, delivering)
    options.add_argument("model")
    options.add_argument(
        "--since", required=True, type=utc_time, help="the first run time to list"
    )
    options = add(deliver)
    options.add_argument("feeds", nargs="+", choices=FEEDS)
    options.add_argument(
        "--sources", required=True, help="folder that holds the delivery"
    )
    options.add_argument("--deliveries", required=True, help="folder of all deliveries")
    options = add(land)
    options.add_argument(
        "--sources", required=True, help="folder that holds the delivery"
    )
    options.add_argument("--object-landing", required=True, help="the day folders")
    options = add(follow, stored)
    options.add_argument("table", choices=STREAM_CONSUMERS)
    options.add_argument(
        "--landing", required=True, help="folder in which the feed's files land"
    )
    options.add_argument(
        "--every", help="as '5 minutes'; otherwise stop when caught up"
    )
    options.add_argument("--files-per-batch", type=int)
    add(index, stored).add_argument(
        "--index", required=True, help="new folder for the index"
    )
    options = add(search, delivering)
    options.add_argument("searches", nargs="+")
    options.add_argument("--index", required=True, help="folder of the index")
    options.add_argument("--loose", action="store_true", help="forgive typing errors")
    options.add_argument("--limit", type=int, default=20, help="hits per search")
    add(jobs)
    options = add(job, delivering)
    options.add_argument(
        "name", choices=JOBS, metavar="name", help="see the jobs command"
    )
    options.add_argument("--sources", required=True, help="folder of the source tables")
    options.add_argument("--at", type=utc_time, help="the time that the job reports on")
    options.add_argument(
        "--warehouse", help="read the vault from here instead of deriving it"
    )
    return parser


def utc_time(text: str) -> datetime:
    """An ISO 8601 date or time as the zoneless UTC that the warehouse stores."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Namespace) -> Warehouse:
    landing = arguments.object_landing
    sources = Sources(
        _get_or_create_session(), arguments.sources, object_landing=landing, verify=True
    )
    deliveries = arguments.deliveries and Deliveries(
        sources.spark, arguments.deliveries
    )
    return Warehouse(arguments.warehouse, sources, deliveries)


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(100, truncate=False)
