"""Run a batch job on a directory of tables and write its result to ``<output_dir>/result``."""

import inspect
from collections.abc import Callable, Sequence

from linkrank.cli import UsageErrorParser
from linkrank.jobs import (
    dump_checks,
    dump_conversion,
    dump_ranking,
    files,
    first_iteration,
    graph_ranking,
    models,
    rank_uses,
    structure,
    updates,
)
from linkrank.session import build_session
from linkrank.sources.versions import VersionedFolder

JOB_MODULES = (
    dump_checks,
    dump_ranking,
    first_iteration,
    dump_conversion,
    updates,
    graph_ranking,
    rank_uses,
    structure,
    models,
)

INPUT_DESCRIPTIONS = {
    "data_dir": "folder that holds <table>.parquet for each input table",
    "links_path": "file or folder of lines like '1: 2 3'",
    "titles_path": "file or folder whose k-th line is the title of page k",
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the path to its result."""
    parser = UsageErrorParser(prog="linkrank.jobs", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in {
        "import_dump_files": files.import_dump_files,
        **discover_jobs(),
    }.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        for parameter in filter(
            INPUT_DESCRIPTIONS.get, inspect.signature(job).parameters
        ):
            subparser.add_argument(parameter, help=INPUT_DESCRIPTIONS[parameter])
        subparser.add_argument(
            "output_dir",
            help="folder for the result and for whatever else the job stores",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = build_session()
    path_args = [
        getattr(options, name)
        for name in inspect.signature(options.job).parameters
        if name in options
    ]
    result_folder = VersionedFolder(spark, f"{options.output_dir}/result")
    result_folder.write(options.job(spark, *path_args))
    print(result_folder.history()[0].path)


if __name__ == "__main__":
    main()
