"""Command-line interface: ``presslens JOB --option value ...``, with one subcommand per job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from presslens.commands import Job, add_job_subcommands, run_job, summary
from presslens.jobs import corpus, evaluation, ingest, scoring, token_table, training
from presslens.plans.catalog import PLANS
from presslens.sources.storage import Workspace
from presslens.streaming import articles, metrics


def run_plan(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named analysis over a directory of tables and write the result to ``output``/``name``."""
    return Workspace(spark, output).write(name, PLANS[name](spark, data_dir))


JOBS: Sequence[Job] = (
    ingest.ingest_articles,
    ingest.ingest_claims,
    corpus.build_corpus,
    corpus.build_split,
    corpus.export_features,
    corpus.export_corpus_features,
    corpus.export_encoder_sets,
    training.train_text_model,
    training.train_from_corpus,
    training.train_from_features,
    training.train_linear_models,
    training.store_embeddings,
    training.train_embedding_model,
    scoring.score_table,
    scoring.score_bundles,
    evaluation.evaluate_saved_models,
    evaluation.evaluate_models,
    evaluation.measure_leakage,
    evaluation.compare_families,
    evaluation.evaluate_raw_files,
    token_table.merge_load,
    articles.preprocess_feed,
    articles.score_feed,
    articles.count_feed_tokens,
    metrics.monitor_outputs,
    run_plan,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="presslens", description="News-credibility analytics on Spark."
    )
    subparsers = add_job_subcommands(parser, JOBS)
    subparsers.add_parser(
        "list-plans", help="List the analyses that run-plan knows."
    ).set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if options["job"] is None:
        print("\n".join(f"{name:30}{summary(plan)}" for name, plan in PLANS.items()))
        return
    if options["job"] is run_plan and options["name"] not in PLANS:
        parser.error(f"there is no plan {options['name']!r}; see list-plans")
    run_job(**options)
