"""Jobs that run the operators on Parquet tables. Each job writes its tables to the ``output`` directory.

A rerun overwrites the job's own tables. Jobs that remove text output document tables, so they can be chained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm import quality, sketches, toxicity, warc
from presslens.llm.bpe import BytePairCodec
from presslens.llm.language import SWITCH_PENALTY, LanguageModel
from presslens.llm.packing import assemble_sequences, pack_documents
from presslens.llm.simhash import drop_near_duplicates
from presslens.llm.substrings import trim_documents
from presslens.llm.tables import read_stored, repartition_texts
from presslens.llm.tokenizing import load_encoder_factory
from presslens.llm.url_filter import apply_url_rules
from presslens.sources.storage import Workspace

_RULE_REPORT_SCHEMA = (
    "rule string, accuracy double, bad_weight double, good_weight double"
)


def archive_pages(
    spark: SparkSession, pages: str, output: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write pages as WARC files to ``output``/warc, which must not exist, and write a manifest to ``archives``."""
    workspace = Workspace(spark, output)
    manifest = warc.write_archives(
        read_stored(spark, "pages", pages), workspace.path("warc"), min_revisit_bytes
    )
    return workspace.write("archives", manifest)


def read_archives(
    spark: SparkSession, archives: str, output: str, chunk_bytes: int = warc.CHUNK_BYTES
) -> DataFrame:
    """Extract a directory of WARC files into payload ``chunks`` and a ``records`` index."""
    workspace = Workspace(spark, output)
    chunks = workspace.write("chunks", warc.read_chunks(spark, archives, chunk_bytes))
    return workspace.write("records", warc.build_record_index(chunks))


def filter_urls(
    spark: SparkSession, pages: str, rules: str, output: str, redirects: str = ""
) -> DataFrame:
    """Write an allow or block decision for each page to ``url_verdicts``.

    The ``rules`` table has action and rule columns. The optional ``redirects`` table has source and target columns.
    """
    redirects_df = read_stored(spark, "redirects", redirects) if redirects else None
    verdicts = apply_url_rules(
        read_stored(spark, "pages", pages),
        read_stored(spark, "url_rules", rules),
        redirects_df,
    )
    return Workspace(spark, output).write("url_verdicts", verdicts)


def rate_quality(
    spark: SparkSession, documents: str, output: str, min_probability: float = 0.5
) -> DataFrame:
    """Write document scores to ``quality`` and each rule's learned accuracy and weights to ``quality_rules``."""
    workspace = Workspace(spark, output)
    scores, model = quality.score_quality(
        _load_documents(spark, documents), quality.RULES, min_probability
    )
    rule_stats = zip(
        quality.RULES, model.accuracies.tolist(), model.vote_weights.tolist()
    )
    report_rows = [
        (rule.name, accuracy, bad, good)
        for rule, accuracy, (bad, _, good) in rule_stats
    ]
    workspace.report(
        "quality_rules", spark.createDataFrame(report_rows, _RULE_REPORT_SCHEMA)
    )
    return workspace.write("quality", scores)


def score_toxicity(
    spark: SparkSession,
    documents: str,
    examples: str,
    labels: str,
    output: str,
    max_bytes_per_class: int = toxicity.MAX_BYTES_PER_CLASS,
) -> DataFrame:
    """Train on the ``examples`` that have ``labels`` and write a score for each document to ``toxicity``."""
    labels_df = read_stored(spark, "labels", labels)
    model = toxicity.ToxicityModel.fit(
        _load_documents(spark, examples), labels_df, max_bytes_per_class
    )
    scores = _load_documents(spark, documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return Workspace(spark, output).write("toxicity", scores)


def identify_languages(
    spark: SparkSession,
    documents: str,
    examples: str,
    output: str,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Train on ``examples`` and write document-level and span-level language labels to ``languages``."""
    prediction = LanguageModel.fit(_load_documents(spark, examples)).identify(
        "text", switch_penalty
    )
    labelled = _load_documents(spark, documents).select(
        "doc_id", prediction.alias("found")
    )
    return Workspace(spark, output).write(
        "languages", labelled.select("doc_id", "found.*")
    )


def measure_overlap(
    spark: SparkSession,
    documents: str,
    corpus: str,
    output: str,
    scale: int = sketches.SCALE,
) -> DataFrame:
    """Estimate each document's containment in ``corpus`` and write the results to ``overlap``."""
    hashes = sketches.sketch("text", scale).alias("hashes")
    corpus_sketch = sketches.merge_sketches(
        _load_documents(spark, corpus).select(hashes)
    )
    overlap = sketches.containment_in_corpus(
        _load_documents(spark, documents).select("doc_id", hashes), corpus_sketch
    )
    return Workspace(spark, output).write("overlap", overlap)


def drop_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Write the first document of each near-duplicate cluster to ``distinct_documents``."""
    deduplicated = drop_near_duplicates(
        _load_documents(spark, documents), shingle_words, max_distance
    )
    return Workspace(spark, output).write("distinct_documents", deduplicated)


def cut_passages(
    spark: SparkSession, documents: str, output: str, window: int = 50
) -> DataFrame:
    """Remove passages of ``window`` words that occur in an earlier document and write ``trimmed_documents``."""
    return Workspace(spark, output).write(
        "trimmed_documents", trim_documents(_load_documents(spark, documents), window)
    )


def encode_texts(
    spark: SparkSession, documents: str, rank_file: str, output: str
) -> DataFrame:
    """Encode each document with byte-level BPE and write the results to ``token_ids``."""
    ids = BytePairCodec.load(rank_file).encode("text").alias("ids")
    encoded = (
        _load_documents(spark, documents)
        .select("doc_id", ids)
        .withColumn("n_tokens", F.size("ids"))
    )
    return Workspace(spark, output).write("token_ids", encoded)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    end_id: int,
    output: str,
    capacity: int = 2048,
) -> DataFrame:
    """Pack documents into ``sequences`` padded with ``end_id``, and record each piece's position in ``pieces``."""
    workspace = Workspace(spark, output)
    encoder_factory = load_encoder_factory(tokenizer_file)
    pieces = workspace.write(
        "pieces",
        pack_documents(
            _load_documents(spark, documents), encoder_factory, end_id, capacity
        ),
    )
    return workspace.write("sequences", assemble_sequences(pieces, end_id, capacity))


def _load_documents(spark: SparkSession, path: str) -> DataFrame:
    return repartition_texts(read_stored(spark, "documents", path))
