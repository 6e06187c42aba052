"""Predefined pipelines that run the corpus operators on a directory of named Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from calltide.functions.expressions import derive
from calltide.llm.language import LanguageIdentifier
from calltide.llm.mixing import Mixer, round_robin_weights
from calltide.llm.neighbours import VectorIndex
from calltide.llm.packing import tokenize_and_split, pack_pieces
from calltide.llm.quality import QualityClassifier
from calltide.llm.simhash import SimHash
from calltide.llm.tokenizer import Tokenizer
from calltide.llm.toxicity import ToxicityTagger
from calltide.llm.warc import read_archives, resolve_revisits, write_archives
from calltide.sources.dataset import Dataset

PACKING_TOKENIZER = "word_bpe_49k"
NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=3)
SOURCE_MIX = Mixer(round_robin_weights(1, 2, 3), max_epochs=3)


def held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Flag rows in the held-out fold, based on the CRC-32 of ``doc_id`` as a string. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}").alias("held_out")


def train_quality_classifier(dataset: Dataset) -> QualityClassifier:
    """Train the quality classifier, excluding held-out labels."""
    return QualityClassifier.fit(
        dataset.as_stored("documents"), dataset.as_stored("labels").filter(~held_out())
    )


def train_toxicity_tagger(dataset: Dataset) -> ToxicityTagger:
    """Train the toxicity tagger, excluding held-out labels."""
    return ToxicityTagger.fit_on_documents(
        dataset.as_stored("documents"), dataset.as_stored("labels").filter(~held_out())
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in 4096-token sequences, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        docs, Tokenizer.named(docs.sparkSession, PACKING_TOKENIZER)
    )
    return pack_pieces(derive(pieces, ids_crc32="crc32(ids)").drop("ids"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_sequence_layout(Dataset(spark, data_dir).as_stored("documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict the language of every document."""
    docs = (
        Dataset(spark, data_dir)
        .as_stored("documents")
        .select("doc_id", held_out(5, 0), "text", "lang")
    )
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return each page's record metadata."""
    dataset = Dataset(spark, data_dir)
    write_archives(dataset.as_stored("pages"), dataset.path("archives"))
    records = read_archives(spark, dataset.path("archives")).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    resolved = resolve_revisits(records, ["payload_bytes", "payload_digest"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out."""
    dataset = Dataset(spark, data_dir)
    scored = train_quality_classifier(dataset).score(dataset.as_stored("documents"))
    return scored.select("doc_id", held_out(), "score", "predicted")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and return the offsets of its toxic spans."""
    dataset = Dataset(spark, data_dir)
    scored = train_toxicity_tagger(dataset).score(dataset.as_stored("documents"))
    return scored.select("doc_id", held_out(), "score", "predicted", "spans")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = NEAR_DUPLICATES.components(
        Dataset(spark, data_dir).as_stored("documents")
    )
    return derive(clusters, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2 and 3, and return per-document sampling statistics."""
    return SOURCE_MIX.mix(Dataset(spark, data_dir).as_stored("documents")).usage()


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = Dataset(spark, data_dir).as_stored("embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)
