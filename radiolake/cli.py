"""Run radiolake's batch and streaming jobs from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence

from radiolake.catalog import JOBS
from radiolake.operators.training import TrainingSettings
from radiolake.operators.transforms import PREPARATIONS
from radiolake.plans.inference.models import import_onnx
from radiolake.protocol import VALIDATION_THRESHOLD
from radiolake.session import build_session
from radiolake.sources.incremental import read_table
from radiolake.sources.locations import Location
from radiolake.sources.tables import write_results
from radiolake.streaming.feeds import FILES_PER_BATCH
from radiolake.streaming.jobs import STREAMS, watch_inbox

_ALL_JOBS = JOBS | {name: job for name, (job, _) in STREAMS.items()}
_RESERVED_PARAMS = ("spark", "archive_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("radiolake").setLevel(logging.INFO)
    options.action(options)


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, _ALL_JOBS))
    for name, job in _ALL_JOBS.items():
        print(f"{name:{width}}  {_get_job_description(job).splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    job = _ALL_JOBS[options.job]
    print(_get_job_description(job))
    if options.job in JOBS:
        for parameter in _get_configurable_params(job):
            is_required = parameter.default is parameter.empty
            value = "(required)" if is_required else json.dumps(parameter.default)
            print(f"  --set {parameter.name}={value}")


def _get_configurable_params(job: Callable) -> Iterator[inspect.Parameter]:
    """Yield the job parameters that have no dedicated CLI option and are passed with ``--set``."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "settings":
            yield from inspect.signature(TrainingSettings).parameters.values()
        elif name not in _RESERVED_PARAMS and parameter.kind != parameter.VAR_KEYWORD:
            yield parameter


def _get_job_description(job: Callable) -> str:
    return inspect.getdoc(job).replace("``", "`")


def _show_table(options: argparse.Namespace) -> None:
    spark = build_session("show", options.master)
    read_table(Location(spark, options.table)).show(options.rows, truncate=40)


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = dict(options.set)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        job_kwargs["output_dir"] = options.output
    try:
        signature.bind(None, options.archive, **job_kwargs)
    except TypeError as error:
        raise SystemExit(f"{options.job}: {error}") from None

    spark = build_session(options.job, options.master)
    result = job(spark, options.archive, **job_kwargs)
    if options.output:
        result = write_results(result, Location(spark, options.output) / "result")
    result.show(truncate=40)


def _run_stream(options: argparse.Namespace) -> None:
    result = watch_inbox(
        build_session(options.job, options.master),
        options.job,
        options.inbox,
        options.output,
        restart_dir=options.restart,
        archive_dir=options.archive,
        model_dir=options.model,
        interval=options.every,
        files_per_batch=options.files_per_batch,
        reader=options.reader,
    )
    result.show(truncate=40)


def _import_model(options: argparse.Namespace) -> None:
    spark = build_session("import-model", options.master)
    import_onnx(
        spark, options.file, options.output, options.preparation, options.threshold
    )


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("radiolake", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list every job").set_defaults(action=_list_jobs)

    describe = commands.add_parser(
        "describe", help="say what a job does and what it can be told"
    )
    describe.set_defaults(action=_describe_job)
    describe.add_argument("job", choices=_ALL_JOBS, metavar="JOB")

    show = commands.add_parser(
        "show", help="print rows of a table that a job has written"
    )
    show.set_defaults(action=_show_table)
    show.add_argument("table", help="the table's folder")
    show.add_argument("--rows", type=int, default=20)

    run = commands.add_parser("run", help="run a batch job over an archive")
    run.set_defaults(action=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--archive", required=True, help="folder with the archive's tables"
    )
    run.add_argument("--output", help="folder for the job's tables and its result")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text; may be repeated",
    )

    stream = commands.add_parser(
        "stream", help="keep tables current from an inbox folder"
    )
    stream.set_defaults(action=_run_stream)
    stream.add_argument("job", choices=STREAMS, metavar="JOB")
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--output", required=True, help="folder for the job's tables")
    stream.add_argument(
        "--restart", help="folder for the stream's position (OUTPUT/restart)"
    )
    stream.add_argument("--archive", help="archive with the sample list or the network")
    stream.add_argument("--model", help="folder of a trained or imported model")
    stream.add_argument(
        "--reader", metavar="MODULE:FUNCTION", help="a fuller DICOM reader"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    model = commands.add_parser(
        "import-model", help="make a model folder from an ONNX file"
    )
    model.set_defaults(action=_import_model)
    model.add_argument("file", help="an exported classifier or backbone")
    model.add_argument("--output", required=True, help="folder for the model")
    model.add_argument("--preparation", choices=PREPARATIONS, default="rescale")
    model.add_argument("--threshold", type=float, default=VALIDATION_THRESHOLD)
    return parser
