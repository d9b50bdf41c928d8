"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables. All stages
except the last return the retained documents.
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.commands import add_job_subcommands, run_job
from presslens.llm.language import LanguageModel
from presslens.llm.packing import assemble_sequences, pack_documents
from presslens.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE
from presslens.llm.simhash import drop_near_duplicates
from presslens.llm.substrings import trim_documents
from presslens.llm.tables import read_table, repartition_texts
from presslens.llm.tokenizing import load_encoder_factory, vocabulary_file
from presslens.llm.toxicity import THRESHOLD, ToxicityModel
from presslens.sources.storage import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labels in ``sf_dir`` and drop toxic documents. Texts with no words are kept."""
    docs = _prepare_documents(docs)
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are less than half in any single known language.

    If no document has a ``lang`` label to train on, all documents are kept.
    """
    docs = _prepare_documents(docs)
    model = LanguageModel.fit(docs)
    return (
        docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SHARE)
        if model.languages
        else docs
    )


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the lowest id, even if that row is duplicated."""
    return drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents that lose all their words."""
    return trim_documents(_prepare_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return one row per document chunk, with its token ids and sequence position."""
    return pack_documents(
        _prepare_documents(docs),
        load_encoder_factory(vocabulary_file(TOKENIZER_FILE)),
        END_OF_DOCUMENT,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", keep_first_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    return _apply_stages(Workspace.fresh(spark, "corpus-pipeline"), sf_dir)


def prepare_corpus(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each stage and the padded ``sequences`` to ``output``, and report per-stage corpus size in ``funnel``.

    A rerun resumes after the last completed table, so use a different ``output`` for different input.
    """
    workspace = Workspace(spark, output, resuming=True)
    workspace.write(
        "sequences",
        assemble_sequences(_apply_stages(workspace, data_dir), END_OF_DOCUMENT),
    )

    docs_by_stage = {"input": read_table(spark, data_dir, "documents")} | {
        name: workspace.read(name) for name, _ in STAGES[:-1]
    }
    size_aggs = F.count("*").alias("n_documents"), F.zeroifnull(
        F.sum(F.octet_length("text"))
    ).alias("text_bytes")
    stage_stats = (
        docs.agg(F.lit(step).alias("step"), F.lit(name).alias("stage"), *size_aggs)
        for step, (name, docs) in enumerate(docs_by_stage.items())
    )
    return workspace.report(
        "funnel", reduce(DataFrame.union, stage_stats).orderBy("step")
    )


def _apply_stages(workspace: Workspace, data_dir: str) -> DataFrame:
    docs = read_table(workspace.spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(name, partial(stage, workspace.spark, docs, data_dir))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_texts(docs.select(*COLUMNS))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    add_job_subcommands(parser, [prepare_corpus])
    run_job(**vars(parser.parse_args()))
