"""Corpus table definitions and processing settings shared by the queries and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from trialstar.llm.mixing import length_priority, mix_sources, word_count
from trialstar.llm.pii import Detector, fit_detector
from trialstar.llm.pii_examples import generate_synthetic_examples
from trialstar.llm.tokens import tokenize_into_chunks, tokenizer_path
from trialstar.llm.toxicity import ToxicityModel, fit_toxicity
from trialstar.llm.urls import ALLOW, BLOCK
from trialstar.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url"),
}

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
N_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``, selecting only the columns the operators use."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])


def doc_id_bucket(n_buckets: int) -> Column:
    """Bucket each ``doc_id`` by the CRC-32 of its string form, which other tools can reproduce."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets


def is_label_held_out() -> Column:
    """Return whether a document is in the 25% whose labels are held out for model evaluation."""
    return doc_id_bucket(4) == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir`` that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~is_label_held_out()))


def train_pii_detector(spark: SparkSession) -> Detector:
    """Train a PII detector on synthetic examples, since no table has PII labels."""
    return fit_detector(generate_synthetic_examples(spark))


def mix_documents(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Resample documents into a source-weighted mix of equal size, with the ``keep`` columns."""
    sized_docs = docs.select(
        *keep,
        word_count("text").alias("size"),
        length_priority("text").alias("priority")
    )
    return mix_sources(sized_docs, SOURCE_WEIGHTS, col("size"), col("priority"))


def pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a sequence, with token ids and their checksum."""
    texts = docs.select("doc_id", "text")
    tokenizer_file = tokenizer_path(TOKENIZER)
    chunks = tokenize_into_chunks(
        texts, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
