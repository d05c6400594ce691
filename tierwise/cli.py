"""Command-line interface with one subcommand per job. Exceptions propagate, so a failed job exits non-zero."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_CLUSTERING, DEFAULT_RULES, ClusterConfig, RfmConfig
from tierwise.jobs import (
    backfill,
    campaigns,
    customer_table,
    full_run,
    loading,
    quarantine,
    reporting,
    segmentation,
)
from tierwise.jobs.period_review import review_period
from tierwise.operators import experiments, scoring
from tierwise.operators.churn_model import TEST_FROM
from tierwise.operators.segments import SegmentModel
from tierwise.plans import inputs
from tierwise.plans.catalog import named_queries
from tierwise.sources import schemas, tables
from tierwise.sources.outputs import publish
from tierwise.streaming import (
    cluster_assignment,
    cluster_learning,
    daily_spend,
    lapse_alerts,
    level_counts,
    payment_totals,
    upload_loading,
    upload_quality,
    upload_scoring,
)
from tierwise.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    await_all,
    create_file_stream_reader,
)

Handler = Callable[[SparkSession, Namespace], None]

_ARGUMENTS = {
    "input": dict(help="a CSV file or a folder of them; the header names the columns"),
    "inbox": dict(help="the folder in which new files arrive"),
    "data_dir": dict(help="the folder with the Parquet tables"),
    "output_dir": dict(help="the folder for the job's outputs"),
    "model_dir": dict(help="the folder of a saved segment model"),
    "export": dict(help="the CSV export of a segmentation"),
    "table": dict(help="the warehouse table of raw customer records"),
    "result_table": dict(help="the warehouse table for the segmented customers"),
    "name": dict(
        help="the name of the query; an unknown one lists them all",
        choices=named_queries(),
        metavar="name",
    ),
    "--start-date": dict(type=date.fromisoformat, help="first day of the period"),
    "--end-date": dict(type=date.fromisoformat, help="last day of the period"),
    "--amount-limit": dict(type=float, help="amount that makes an outlier"),
    "--times-limit": dict(type=int, help="payments that make an outlier"),
    "--iso-dates": dict(
        action="store_true", help="also read last payment dates written like 2016-07-05"
    ),
    "--clusters": dict(
        type=int, default=DEFAULT_CLUSTERING.k, help="number of clusters"
    ),
    "--seed": dict(
        type=int,
        default=DEFAULT_CLUSTERING.seed,
        help="seed of the starting centres or of the draw",
    ),
    "--parts": dict(
        action="store_true", help="export a folder of CSV parts instead of one file"
    ),
    "--location": dict(
        help="where to keep the result table's files if it has to be created"
    ),
    "--stop-after": dict(
        choices=full_run.JOBS, default=full_run.JOBS[-1], help="the last job to do"
    ),
    "--restart": dict(action="store_true", help="do finished jobs again"),
    "--dates": dict(
        type=date.fromisoformat,
        nargs="+",
        required=True,
        help="the end dates to rebuild",
    ),
    "--batches": dict(
        type=int, default=1, help="merge the new updates in so many batches"
    ),
    "--test-from": dict(
        type=date.fromisoformat,
        default=TEST_FROM,
        help="hold out the checks from this day on",
    ),
    "--every": dict(
        help='keep running, with a batch this often, such as "1 minute"; by default stop once caught up'
    ),
    "--batch-files": dict(
        type=int,
        default=MAX_FILES_PER_TRIGGER,
        help="the most files in one batch; the rest go into the next",
    ),
    "--as-of": dict(
        type=date.fromisoformat,
        default=date.today(),
        help="give the warnings due by this day",
    ),
    "--model": dict(help="the folder of a saved segment model to start from"),
    "--refine": dict(
        action="store_true",
        help="move the saved model's centres to these customers first",
    ),
    "--extract-date": dict(
        type=date.fromisoformat,
        default=DEFAULT_RULES.end_date,
        help="end date of the extract",
    ),
    "--control-share": dict(
        type=float, default=0.1, help="the share of each stratum to hold back"
    ),
    "--test-contacts-from": dict(
        type=date.fromisoformat,
        default=campaigns.TEST_CONTACTS_FROM,
        help="hold out the contacts from this day on",
    ),
    "--save-to": dict(
        help="publish the result in this folder instead of showing its first rows"
    ),
}
_RULE_OPTIONS = (
    "--start-date",
    "--end-date",
    "--amount-limit",
    "--times-limit",
    "--iso-dates",
)
_CLUSTERING_OPTIONS = ("--clusters", "--seed")
_STREAMING_OPTIONS = ("--every", "--batch-files", "--save-to")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in a SparkSession whose master and configuration come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tierwise {args.command}")
    with (builder.enableHiveSupport() if args.hive else builder).getOrCreate() as spark:
        args.handler(spark, args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` on the parsed arguments."""
    parser = ArgumentParser(
        prog="tierwise", description="Customer-value analytics on Spark."
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep warehouse tables in the Hive metastore",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command(
    "run",
    "input",
    "table",
    "output_dir",
    *_RULE_OPTIONS,
    *_CLUSTERING_OPTIONS,
    "--parts",
    "--stop-after",
    "--restart",
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the load, segment and report jobs, resuming an interrupted run."""
    pipeline = full_run.FullRun(
        spark,
        args.input,
        args.table,
        args.output_dir,
        _build_rfm_config(args),
        _build_cluster_config(args),
        single_file=not args.parts,
    )
    pipeline.run(stop_after=args.stop_after, restart=args.restart).show()


@_command("load", "input", "table", "output_dir")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a warehouse table."""
    loading.load_uploads(spark, args.input, args.table, args.output_dir).show(
        truncate=False
    )


@_command(
    "segment",
    "input",
    "output_dir",
    *_RULE_OPTIONS,
    *_CLUSTERING_OPTIONS,
    "--parts",
    "--model",
    "--refine",
)
def _segment(spark: SparkSession, args: Namespace) -> None:
    """Clean, score and cluster the customers in CSV files, and export them as CSV."""
    if args.refine and not args.model:
        raise ValueError("--refine needs a --model")
    saved_model = SegmentModel.load(spark, args.model) if args.model else None
    options = dict(
        single_file=not args.parts, saved_model=saved_model, refine=args.refine
    )
    segmentation.segment_files(
        spark,
        args.input,
        args.output_dir,
        _build_rfm_config(args),
        _build_cluster_config(args),
        **options,
    )


@_command(
    "resegment",
    "data_dir",
    "model_dir",
    "output_dir",
    *_RULE_OPTIONS,
    "--parts",
    "--refine",
)
def _resegment(spark: SparkSession, args: Namespace) -> None:
    """Segment the updated customers with a saved model, and export them as CSV."""
    customers = inputs.current_subscribers(
        spark, args.data_dir, _build_rfm_config(args)
    )
    options = dict(refine=args.refine, single_file=not args.parts)
    segmentation.resegment(
        customers, args.model_dir, args.output_dir, _build_rfm_config(args), **options
    )


@_command(
    "segment-table",
    "table",
    "result_table",
    *_RULE_OPTIONS,
    *_CLUSTERING_OPTIONS,
    "--location",
)
def _segment_table(spark: SparkSession, args: Namespace) -> None:
    """Clean, score and cluster the customers in a warehouse table, and write them to a result table."""
    segmentation.segment_table(
        spark,
        args.table,
        args.result_table,
        _build_rfm_config(args),
        _build_cluster_config(args),
        result_location=args.location,
    )


@_command("report", "export", "output_dir")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish KPIs and chart data for a segmentation export."""
    reporting.report_segments(spark, args.export, args.output_dir)["kpis"].show(
        vertical=True
    )


@_command("quarantine", "data_dir", "output_dir", *_RULE_OPTIONS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed lines and records rejected during cleaning."""
    quarantine.quarantine_lines(
        tables.read_upload_lines(spark, args.data_dir), args.output_dir
    )
    quarantine.quarantine_records(
        tables.read_subscribers(spark, args.data_dir),
        args.output_dir,
        _build_rfm_config(args),
    ).show()


@_command("churn-warnings", "data_dir", "output_dir", *_RULE_OPTIONS)
def _churn_warnings(spark: SparkSession, args: Namespace) -> None:
    """Publish the customers at high risk of churn."""
    campaigns.publish_churn_warnings(
        _load_scored_subscribers(spark, args), args.output_dir
    )


@_command("churn-scores", "data_dir", "output_dir", *_RULE_OPTIONS, "--test-from")
def _churn_scores(spark: SparkSession, args: Namespace) -> None:
    """Train the churn model and publish each customer's churn probability."""
    labels = tables.read_retention_labels(spark, args.data_dir)
    campaigns.publish_churn_scores(
        _load_scored_subscribers(spark, args), labels, args.output_dir, args.test_from
    )


@_command("value-trends", "data_dir", "output_dir", *_RULE_OPTIONS)
def _value_trends(spark: SparkSession, args: Namespace) -> None:
    """Publish the customers with a golden or declining value trend."""
    payments = tables.read_payments(spark, args.data_dir)
    campaigns.publish_value_trends(
        _load_scored_subscribers(spark, args),
        payments,
        args.output_dir,
        _build_rfm_config(args),
    )


@_command("review", "data_dir", "output_dir", *_RULE_OPTIONS)
def _review(spark: SparkSession, args: Namespace) -> None:
    """Publish a period's scores, churn risks, trends, personas, recommendations, forecasts and lifetime values."""
    readers = (
        tables.read_subscribers,
        tables.read_payments,
        tables.read_retention_labels,
    )
    review_period(
        *(read(spark, args.data_dir) for read in readers),
        args.output_dir,
        _build_rfm_config(args),
    )


@_command(
    "campaign-audience",
    "data_dir",
    "output_dir",
    *_RULE_OPTIONS,
    "--control-share",
    "--seed",
)
def _campaign_audience(spark: SparkSession, args: Namespace) -> None:
    """Publish the next retention campaign's contact list and control group."""
    rules = _build_rfm_config(args)
    contacts = tables.read_campaign_contacts(spark, args.data_dir)
    scored = scoring.reportable_scores(
        inputs.current_subscribers(spark, args.data_dir, rules), rules
    )
    sampling_options = dict(control_share=args.control_share, seed=args.seed)
    campaigns.publish_audience(
        scored, contacts, args.output_dir, rules, **sampling_options
    )


@_command(
    "campaign-targeting",
    "data_dir",
    "output_dir",
    *_RULE_OPTIONS,
    "--test-contacts-from",
)
def _campaign_targeting(spark: SparkSession, args: Namespace) -> None:
    """Train an uplift model on campaign results and publish the uplift scores."""
    contacts = tables.read_campaign_contacts(spark, args.data_dir)
    payments = tables.read_payments(spark, args.data_dir)
    participants = experiments.participants(contacts, payments, _build_rfm_config(args))
    customers = inputs.clean_subscribers(spark, args.data_dir, _build_rfm_config(args))
    campaigns.publish_uplift_scores(
        participants, customers, args.output_dir, args.test_contacts_from
    )


@_command("backfill", "data_dir", "output_dir", "--dates", *_RULE_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill scores for past end dates from the payment ledger."""
    backfill.backfill_scores(
        tables.read_payments(spark, args.data_dir),
        args.output_dir,
        args.dates,
        _build_rfm_config(args),
    )


@_command(
    "refresh", "data_dir", "output_dir", *_RULE_OPTIONS, "--extract-date", "--batches"
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new updates into the customer table and recompute scores as of the end date."""
    records = tables.read_subscribers(spark, args.data_dir)
    updates = tables.read_updates(spark, args.data_dir)
    customer_table.refresh(
        records,
        updates,
        args.output_dir,
        args.extract_date,
        _build_rfm_config(args),
        batches=args.batches,
    )


@_command("query", "name", "data_dir", *_RULE_OPTIONS, "--save-to")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query = named_queries()[args.name]
    rules_param = signature(query).parameters.get("rules")
    options = (
        {"rules": _build_rfm_config(args, rules_param.default)} if rules_param else {}
    )
    _present(query(spark, args.data_dir, **options), args.name, args)


@_command("stream-load", "inbox", "output_dir", *_RULE_OPTIONS, *_STREAMING_OPTIONS)
def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files as they arrive, parsing each with its own header."""
    await_all(
        upload_loading.start(
            spark,
            args.inbox,
            args.output_dir,
            batch_files=args.batch_files,
            every=args.every,
        )
    )
    _present(
        upload_loading.read(spark, args.output_dir, _build_rfm_config(args)),
        "current_files",
        args,
    )


@_command("stream-scores", "inbox", "output_dir", *_RULE_OPTIONS, *_STREAMING_OPTIONS)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Load and score customers as CSV files arrive."""
    trigger_options = dict(batch_files=args.batch_files, every=args.every)
    await_all(
        upload_scoring.start(
            spark,
            args.inbox,
            args.output_dir,
            _build_rfm_config(args),
            **trigger_options,
        )
    )
    _present(upload_scoring.read(spark, args.output_dir), "current_scores", args)


@_command("stream-quality", "inbox", "output_dir", *_STREAMING_OPTIONS)
def _stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Count data quality errors per upload as its lines arrive."""
    await_all(
        upload_quality.start(
            _read_parquet_stream(spark, args, schemas.UPLOAD_LINES_SCHEMA),
            args.output_dir,
            every=args.every,
        )
    )
    _present(upload_quality.read(spark, args.output_dir), "current_file_quality", args)


@_command(
    "stream-levels",
    "inbox",
    "data_dir",
    "output_dir",
    *_RULE_OPTIONS,
    *_STREAMING_OPTIONS,
)
def _stream_levels(spark: SparkSession, args: Namespace) -> None:
    """Maintain customer counts and spend per value level as updates arrive."""
    updates = _read_parquet_stream(spark, args, schemas.UPDATES_SCHEMA)
    records = tables.read_subscribers(spark, args.data_dir)
    await_all(
        level_counts.start(
            updates, records, args.output_dir, _build_rfm_config(args), every=args.every
        )
    )
    _present(level_counts.read(spark, args.output_dir), "current_level_counts", args)


@_command(
    "stream-labels",
    "inbox",
    "data_dir",
    "output_dir",
    *_RULE_OPTIONS,
    "--model",
    *_STREAMING_OPTIONS,
)
def _stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Label updates with their cluster as they arrive."""
    updates = _read_parquet_stream(spark, args, schemas.UPDATES_SCHEMA)
    model = _load_segment_model(spark, args)
    await_all(
        cluster_assignment.start(
            updates, model, args.output_dir, _build_rfm_config(args), every=args.every
        )
    )
    _present(cluster_assignment.read(spark, args.output_dir), "current_labels", args)


@_command(
    "stream-centres",
    "inbox",
    "data_dir",
    "output_dir",
    *_RULE_OPTIONS,
    "--model",
    *_STREAMING_OPTIONS,
)
def _stream_centroids(spark: SparkSession, args: Namespace) -> None:
    """Incrementally adjust the cluster centroids as updates arrive."""
    updates = _read_parquet_stream(spark, args, schemas.UPDATES_SCHEMA)
    model = _load_segment_model(spark, args)
    customers = _load_dated_subscribers(spark, args)
    await_all(
        cluster_learning.start(
            updates,
            model,
            customers,
            args.output_dir,
            _build_rfm_config(args),
            every=args.every,
        )
    )
    _present(cluster_learning.read(spark, args.output_dir), "current_centres", args)


@_command("stream-totals", "inbox", "output_dir", *_RULE_OPTIONS, *_STREAMING_OPTIONS)
def _stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain each customer's running totals and value level as payments arrive."""
    payments = _read_parquet_stream(spark, args, schemas.PAYMENTS_SCHEMA)
    await_all(
        payment_totals.start(
            payments, args.output_dir, _build_rfm_config(args), every=args.every
        )
    )
    _present(payment_totals.read(spark, args.output_dir), "current_totals", args)


@_command(
    "stream-spend",
    "inbox",
    "data_dir",
    "output_dir",
    *_RULE_OPTIONS,
    *_STREAMING_OPTIONS,
)
def _stream_spend(spark: SparkSession, args: Namespace) -> None:
    """Aggregate incoming payments by day and value level."""
    payments = _read_parquet_stream(spark, args, schemas.PAYMENTS_SCHEMA)
    await_all(
        daily_spend.start(
            payments,
            _load_scored_subscribers(spark, args),
            args.output_dir,
            every=args.every,
        )
    )
    _present(daily_spend.read(spark, args.output_dir), "current_daily_spend", args)


@_command("stream-lapses", "inbox", "output_dir", "--as-of", *_STREAMING_OPTIONS)
def _stream_lapses(spark: SparkSession, args: Namespace) -> None:
    """Maintain lapse alerts for inactive customers as payments arrive."""
    await_all(
        lapse_alerts.start(
            _read_parquet_stream(spark, args, schemas.PAYMENTS_SCHEMA),
            args.output_dir,
            every=args.every,
        )
    )
    _present(
        lapse_alerts.read(spark, args.output_dir, args.as_of), "current_warnings", args
    )


def _present(result: DataFrame, name: str, args: Namespace) -> None:
    if args.save_to:
        publish(result, args.save_to, name)
    else:
        result.show(truncate=False)


def _build_rfm_config(
    args: Namespace, defaults: RfmConfig = DEFAULT_RULES
) -> RfmConfig:
    names = [option.removeprefix("--").replace("-", "_") for option in _RULE_OPTIONS]
    return replace(
        defaults,
        **{name: value for name in names if (value := getattr(args, name)) is not None},
    )


def _build_cluster_config(args: Namespace) -> ClusterConfig:
    return ClusterConfig(k=args.clusters, seed=args.seed)


def _load_scored_subscribers(spark: SparkSession, args: Namespace) -> DataFrame:
    return inputs.scored_subscribers(spark, args.data_dir, _build_rfm_config(args))


def _load_dated_subscribers(spark: SparkSession, args: Namespace) -> DataFrame:
    return inputs.dated_subscribers(spark, args.data_dir, _build_rfm_config(args))


def _load_segment_model(spark: SparkSession, args: Namespace) -> SegmentModel:
    """Load ``--model``, or default to the stored centroids with scaling fitted to the warehouse on the first run."""
    model_dir = args.model or f"{args.output_dir}/starting_model"
    if not args.model and not SegmentModel.is_saved(spark, model_dir):
        SegmentModel.with_stored_centres(_load_dated_subscribers(spark, args)).save(
            spark, model_dir
        )
    return SegmentModel.load(spark, model_dir)


def _read_parquet_stream(
    spark: SparkSession, args: Namespace, schema: str
) -> DataFrame:
    return (
        create_file_stream_reader(spark, args.batch_files)
        .schema(schema)
        .parquet(args.inbox)
    )
