"""Run one job from the command line (or through spark-submit).

    python -m reviewlens JOB FOLDER [NAME=VALUE ...] [--out PATH] [--format parquet|csv|json] [--master URL]

FOLDER holds the input tables as Parquet (businesses.parquet, reviews.parquet, ...); the job
batch_report_from_json reads business.json, review.json and user.json. NAME=VALUE sets a parameter of
the job, e.g. as_of=2024-06-30 top_n=20, or servers=broker:9092 for stream_analytics_fanout. Values are
Python literals or else text. Without --out the first rows are printed.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewlens import jobs
from reviewlens.session import build_session
from reviewlens.sinks.files import FORMATS, write_result
from reviewlens.streaming import jobs as stream_jobs


def jobs_by_name() -> dict[str, Callable[..., DataFrame]]:
    """The functions of (spark, folder, ...) that return a DataFrame."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (function.__module__ == module.__name__ and not name.startswith("_") and signature.return_annotation == "DataFrame"
                    and list(signature.parameters)[:2] == ["spark", "folder"]):
                found[name] = function
    return found


def parameter(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs_by_name()))
    parser.add_argument("folder")
    parser.add_argument("parameters", nargs="*", type=parameter, metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job, parameters = jobs_by_name()[args.job], dict(args.parameters)
    if unknown := parameters.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    result = job(build_session(args.master, f"reviewlens-{args.job}"), args.folder, **parameters)
    if args.out:
        write_result(result, args.out, args.format)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
