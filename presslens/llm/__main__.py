"""CLI entry point: ``python -m presslens.llm JOB --option value ...``, with one subcommand per job."""

import argparse
from collections.abc import Sequence

from presslens.commands import add_job_subcommands, run_job
from presslens.llm import jobs

JOBS = (
    jobs.archive_pages,
    jobs.read_archives,
    jobs.filter_urls,
    jobs.rate_quality,
    jobs.score_toxicity,
    jobs.identify_languages,
    jobs.measure_overlap,
    jobs.drop_copies,
    jobs.cut_passages,
    jobs.encode_texts,
    jobs.pack_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="presslens.llm", description="Prepare web text for language models."
    )
    add_job_subcommands(parser, JOBS)
    run_job(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
