"""Table-level queries for the LLM data operators. Each takes (spark, data_dir) and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm import warc
from presslens.llm.bpe import BytePairCodec
from presslens.llm.language import LanguageModel
from presslens.llm.packing import pack_documents
from presslens.llm.quality import score_quality
from presslens.llm.simhash import cluster_near_duplicates
from presslens.llm.substrings import remove_repeated_passages
from presslens.llm.tables import fold_id, read_documents, read_table
from presslens.llm.tokenizing import load_encoder_factory, vocabulary_file
from presslens.llm.toxicity import THRESHOLD, ToxicityModel
from presslens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from presslens.llm.words import words
from presslens.sources.storage import Workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter decision, with its main counts and quality probability."""
    scored_df, _ = score_quality(read_documents(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return the record index."""
    archive_dir = Workspace.fresh(spark, "archive").path("warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_record_index(warc.read_chunks(spark, archive_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "n_chunks",
        "error",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    encoder_factory = load_encoder_factory(vocabulary_file(TOKENIZER_FILE))
    packed_df = pack_documents(
        read_documents(spark, data_dir), encoder_factory, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = fold_id(4).eqNullSafe(2)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a third from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = fold_id(3).eqNullSafe(1)
    model = LanguageModel.fit(docs.filter(~held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    trimmed_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return trimmed_df.select(
        "row.doc_id", "n_removed", words("kept_text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision, based on the rules matching its URL and aliases."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes for comparison."""
    codec = BytePairCodec.load(vocabulary_file(RANK_FILE))
    round_trip_df = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
