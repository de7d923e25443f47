"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from dwellgrid.jobs import JOBS
from dwellgrid.session import session_builder
from dwellgrid.sources.addresses import Layers
from dwellgrid.sources.layers import FORMATS, publish_layers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="dwellgrid", description="Subscriber mobility and network coverage jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument("folder", help="the folder that holds the input")
        command.add_argument(
            "--input",
            action="append",
            default=[],
            metavar="NAME=ADDRESS",
            help="read a layer from FORMAT:PATH, table:NAME or saved:OUTPUT_DIR instead",
        )
        command.add_argument(
            "--export", metavar="DIR", help="write the result here, not to screen"
        )
        command.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the export"
        )
        _add_job_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then export its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    name, export_dir, file_format = (
        options.pop(key) for key in ("job", "export", "format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dwellgrid").setLevel(logging.INFO)

    input_dir = options.pop("folder")
    overrides = dict(x.split("=", 1) for x in options.pop("input"))
    inputs = Layers(input_dir, overrides) if overrides else input_dir
    result = JOBS[name](
        session_builder(f"dwellgrid {name}").getOrCreate(), inputs, **options
    )
    if export_dir:
        publish_layers({name: result}, export_dir, file_format)
    else:
        result.show()


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is None:
            parser.add_argument(
                flag, help="default: a scratch folder that ends with the run"
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, Mapping):
            help_text = f"as JSON; default: {json.dumps(default)}"
            parser.add_argument(flag, type=json.loads, default=default, help=help_text)
        elif default is not parameter.empty:
            help_text = f"default: {default}"
            parser.add_argument(
                flag, type=parameter.annotation, default=default, help=help_text
            )
