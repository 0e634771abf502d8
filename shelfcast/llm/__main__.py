"""Run a predefined corpus job: ``python -m shelfcast.llm JOB FOLDER OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.llm import queries
from shelfcast.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.license_report,
        queries.secret_report,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.token_ids,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.repeated_passage_report,
        queries.mixing_rates,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="shelfcast.llm", description=queries.__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
