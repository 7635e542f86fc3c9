"""Compute undamped and damped PageRank for a link dump and write the top-ranked titles."""

import argparse
import sys
from collections.abc import Sequence
from typing import NoReturn

from pyspark.errors import AnalysisException

from linkrank.jobs.files import VARIANTS, write_reports
from linkrank.operators.pagerank import DAMPING, ITERATIONS
from linkrank.operators.report import REPORT_LENGTH
from linkrank.session import build_session


class UsageErrorParser(argparse.ArgumentParser):
    """An argument parser that exits with status 1 on usage errors."""

    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the report job from command-line arguments and return the exit status."""
    parser = UsageErrorParser(
        prog="linkrank",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "links_path", help="file, folder or glob of lines like '1: 2 3'"
    )
    parser.add_argument(
        "titles_path",
        help="file, folder or glob whose k-th line is the title of page k",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        default="output",
        help="folder that gets the reports",
    )
    parser.add_argument(
        "--variants",
        nargs="+",
        choices=VARIANTS,
        default=VARIANTS,
        help="rankings to report",
    )
    parser.add_argument(
        "--iterations",
        type=int,
        default=ITERATIONS,
        help="times that rank is passed on",
    )
    parser.add_argument(
        "--damping", type=float, default=DAMPING, help="damping of the taxation variant"
    )
    parser.add_argument(
        "--top", dest="k", type=int, default=REPORT_LENGTH, help="pages per report"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of setting it aside",
    )
    options = parser.parse_args(argv)
    try:
        write_reports(build_session(), **vars(options))
    except (AnalysisException, FileExistsError, ValueError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0
