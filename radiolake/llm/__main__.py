"""Run one report over a corpus folder and store its result as a table."""

import argparse
from collections.abc import Sequence

from radiolake.llm.queries import REPORTS
from radiolake.session import build_session
from radiolake.sources.locations import Location
from radiolake.sources.tables import write_results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m radiolake.llm`` command-line interface."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser("radiolake.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("corpus_dir", help="folder with documents.parquet")
    parser.add_argument("output_dir", help="folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.report)
    result_df = reports[args.report](spark, args.corpus_dir)
    write_results(result_df, Location(spark, args.output_dir)).show(truncate=40)


if __name__ == "__main__":
    main()
