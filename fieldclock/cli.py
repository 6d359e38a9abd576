"""Run any job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fieldclock.catalog import all_jobs
from fieldclock.session import build_session
from fieldclock.sources.tables import write_table
from fieldclock.streaming.runner import Pace

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str | None: {"type": str},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[str] | None: {"type": str, "nargs": "*"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its result to ``<output-dir>/result`` if ``--output-dir`` is set, and print it."""
    jobs = all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    options["pace"] = Pace(options.get("files_per_batch"), options.get("poll_seconds"))
    _, _, *parameter_names = inspect.signature(job).parameters
    job_kwargs = {name: options[name] for name in parameter_names if name in options}

    result = job(
        spark or build_session(options["master"]), options["input"], **job_kwargs
    )
    if options["output_dir"]:
        result = write_table(result, options["output_dir"], "result")
    result.show(options["show"], truncate=40)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldclock", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("input", help="folder that holds the input")
        command.add_argument(
            "--output-dir", help="folder for the result and the job's other tables"
        )
        command.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is Pace:
                command.add_argument(
                    "--files-per-batch",
                    type=int,
                    help="largest number of files in a batch",
                )
                command.add_argument(
                    "--poll-seconds",
                    type=float,
                    help="keep running, and look this often",
                )
            elif (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
            ):
                flag = "--" + parameter.name.replace("_", "-")
                kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs
                )
    return parser
