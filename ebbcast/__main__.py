"""Command-line interface: train on a CSV file, forecast its next values, or run any batch or streaming job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from ebbcast.model.outlook import LEVEL
from ebbcast.model.settings import COMPACT, FULL
from ebbcast.operators.windows import LOOK_BACK, Windowing
from ebbcast.plans import (
    cleaning,
    datasets,
    evaluation,
    fleets,
    profiling,
    refresh,
    scoring,
    stages,
    targets,
    training,
    uploads,
    windows,
)
from ebbcast.session import get_session
from ebbcast.sources.csv_files import COLUMN_TYPES, CsvFormat
from ebbcast.sources.saved_table import Output
from ebbcast.streaming.forecasts import LiveFineTuning, NextPacketForecast
from ebbcast.streaming.ledger import DatasetLedger
from ebbcast.streaming.monitors import ErrorMonitor, MissingValueMonitor
from ebbcast.streaming.packets import PacketCleaning, PacketIngest
from ebbcast.streaming.windows import LinkWindows

JOB_MODULES = (
    *(profiling, stages, cleaning, targets, windows, uploads),
    *(scoring, training, fleets, datasets, refresh, evaluation),
)
STREAMS = {
    "ingest_packets": PacketIngest,
    "clean_packets": PacketCleaning,
    "missing_monitor": MissingValueMonitor,
    "error_metrics": ErrorMonitor,
    "link_windows": LinkWindows,
    "dataset_ledger": DatasetLedger,
    "next_forecast": NextPacketForecast,
    "fine_tuning": LiveFineTuning,
}
NETWORKS = {"full": FULL, "compact": COMPACT}


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ebbcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the batch jobs").set_defaults(
        command=_list_jobs
    )

    subparser = subparsers.add_parser(
        "refresh", help="train, fine-tune or reuse a forecaster for a CSV file"
    )
    subparser.add_argument(
        "csv", help="a headed CSV file, or a folder of them, in time order"
    )
    subparser.add_argument(
        "--home", required=True, help="the folder that keeps models, ledger and reports"
    )
    subparser.add_argument(
        "--target", help="the column to forecast (default: the best ranked)"
    )
    subparser.add_argument("--look-back", type=int, default=LOOK_BACK)
    subparser.add_argument("--network", choices=NETWORKS, default="full")
    subparser.add_argument("--max-epochs", type=int)
    subparser.add_argument(
        "--time-format",
        help="a Spark datetime pattern, for times that are not recognised",
    )
    subparser.add_argument(
        "--encoding",
        default="utf-8",
        help="such as latin-1, cp1256, shift-jis or utf-16",
    )
    subparser.add_argument(
        "--delimiter", default=",", help="the character between fields"
    )
    subparser.add_argument(
        "--decimal", default=".", help="the decimal mark of numbers, a point or a comma"
    )
    subparser.add_argument(
        "--max-bad-share",
        type=float,
        default=0,
        help="the share of records that may be set aside",
    )
    type_help = f"read a column as one of: {', '.join(COLUMN_TYPES)} (may be repeated)"
    subparser.add_argument(
        "--type",
        type=_declaration,
        action="append",
        default=[],
        metavar="COLUMN=TYPE",
        help=type_help,
    )
    subparser.set_defaults(command=_refresh)

    subparser = subparsers.add_parser(
        "predict", help="forecast the values that follow a CSV file, without training"
    )
    subparser.add_argument(
        "csv", help="a file, or a folder of them, written like that of the last refresh"
    )
    subparser.add_argument("--home", required=True, help="the folder of that refresh")
    subparser.add_argument(
        "--horizon", type=int, default=1, help="how many rows to forecast"
    )
    subparser.add_argument(
        "--level",
        type=float,
        default=LEVEL,
        help="the share of values that an interval should hold",
    )
    subparser.add_argument(
        "--max-bad-share",
        type=float,
        default=0,
        help="the share of records that may be left out",
    )
    subparser.set_defaults(command=_predict)

    subparser = subparsers.add_parser(
        "run", help="run a batch job on a folder of tables"
    )
    subparser.add_argument("job", choices=batch_jobs(), metavar="job")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output",
        required=True,
        help="where the job's tables and its result are saved",
    )
    subparser.add_argument("--network", choices=NETWORKS, help="for jobs that train")
    subparser.set_defaults(command=_run)

    subparser = subparsers.add_parser(
        "stream", help="run a streaming job on files that land in a folder"
    )
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("landing_dir")
    subparser.add_argument(
        "--output", required=True, help="where the job's tables and progress are saved"
    )
    subparser.add_argument(
        "--cleaning-dir", help="a saved cleaning, for the jobs that clean packets"
    )
    subparser.add_argument(
        "--models-dir", help="a model store, for the jobs that forecast"
    )
    subparser.add_argument(
        "--data-dir", help="the folder with upload_lines, for dataset_ledger"
    )
    subparser.add_argument(
        "--parts", type=int, help="how many parts next_forecast hashes its sources into"
    )
    subparser.add_argument(
        "--min-windows",
        type=int,
        help="how many windows fine_tuning waits for before it tunes",
    )
    subparser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up)",
    )
    subparser.set_defaults(command=_stream)
    return parser


def _declaration(text: str) -> tuple[str, str]:
    name, _, column_type = text.rpartition("=")
    if not name or column_type not in COLUMN_TYPES:
        raise argparse.ArgumentTypeError(
            f"write COLUMN=TYPE, with one of: {', '.join(COLUMN_TYPES)}"
        )
    return name, column_type


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in batch_jobs().items()
        )
    )


def _refresh(options: argparse.Namespace) -> None:
    settings = NETWORKS[options.network]
    if limit := options.max_epochs:
        settings = replace(
            settings,
            max_epochs=limit,
            max_tuning_epochs=min(limit, settings.max_tuning_epochs),
        )
    spark = get_session()
    windowing = Windowing(options.look_back)
    csv_format = CsvFormat(
        options.encoding,
        options.delimiter,
        options.decimal,
        options.time_format,
        dict(options.type),
    )
    run = refresh.refresh_from_csv(
        spark,
        options.csv,
        options.home,
        options.target,
        settings,
        windowing,
        csv_format,
        options.max_bad_share,
    )
    summary = {
        "data_status": run.plan.data_status,
        "run_action": run.plan.run_action,
        "epochs": len(run.history),
    }
    print(
        json.dumps(
            {**summary, "target": run.plan.series.signature.target, **run.metrics},
            indent=1,
        )
    )


def _predict(options: argparse.Namespace) -> None:
    forecast_df = refresh.predict_from_csv(
        get_session(),
        options.csv,
        options.home,
        options.horizon,
        options.level,
        options.max_bad_share,
    )
    print(
        json.dumps(
            [row.asDict() for row in forecast_df.orderBy("step_no").collect()], indent=1
        )
    )


def _run(options: argparse.Namespace) -> None:
    job = batch_jobs()[options.job]
    job_kwargs = _select_job_arguments(
        job,
        output_dir=options.output,
        settings=NETWORKS.get(options.network),
        **vars(options),
    )
    spark = get_session()
    Output(spark, options.output).table("result").replace(
        job(spark, **job_kwargs)
    ).show()


def _stream(options: argparse.Namespace) -> None:
    job_kwargs = _select_job_arguments(
        STREAMS[options.job], output_dir=options.output, **vars(options)
    )
    job = STREAMS[options.job](get_session(), **job_kwargs)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(job.arrivals(options.landing_dir), **trigger).awaitTermination()


def _select_job_arguments(job: Callable, /, **kwargs: Any) -> dict[str, Any]:
    """Filter ``kwargs`` to the parameters the job accepts after its SparkSession."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty and kwargs.get(parameter.name) is None:
            raise SystemExit(f"This job needs --{parameter.name.replace('_', '-')}")
    return {
        parameter.name: kwargs[parameter.name]
        for parameter in parameters
        if kwargs.get(parameter.name)
    }


if __name__ == "__main__":
    main()
