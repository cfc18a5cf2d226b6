"""``python -m shelfscope.llm REPORT CORPUS OUTPUT`` writes one report as a new Parquet table."""

import argparse
from collections.abc import Sequence

from shelfscope.llm.queries import REPORTS
from shelfscope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line."""
    parser = argparse.ArgumentParser(
        "shelfscope.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("corpus", help="a folder of corpus tables")
        subparser.add_argument("output", help="the new folder to write")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"shelfscope {args.report.__name__}")
    args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
