"""Queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    nvl,
    octet_length,
    sha2,
    size,
    transform,
)

from trialstar.llm import recipe
from trialstar.llm.context_tree import score_texts
from trialstar.llm.exact_search import top_inner_products
from trialstar.llm.graph_search import build_index, nearest_neighbours
from trialstar.llm.hilbert import assign_shards
from trialstar.llm.packing import pack_pieces
from trialstar.llm.pii import find_personal_data
from trialstar.llm.pii_candidates import KINDS
from trialstar.llm.recipe import doc_id_bucket, read_corpus_table
from trialstar.llm.simhash import near_duplicate_groups
from trialstar.llm.toxicity import score_toxicity
from trialstar.llm.urls import apply_rules, fit_url_model, classify_urls

# Brute-force reference query for :func:`exact_top_products`, in DuckDB SQL.
EXACT_TOP_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT
        q.vec_id AS query_id,
        c.vec_id,
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.steps, c.steps)])::BIGINT AS score
    FROM usable AS q
    JOIN usable AS c ON len(c.steps) = len(q.steps) AND c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM products
QUALIFY rank <= 10
"""


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context tree model trained on 90% of them and a word baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    split_df = docs.select("doc_id", (doc_id_bucket(10) == 0).alias("held_out"), "text")
    return score_texts(split_df, is_training=~col("held_out")).select(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its strict spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast("long")

    docs = read_corpus_table(spark, data_dir, "documents")
    strict_spans = F.filter("spans", lambda span: span.probability.isNull())
    return find_personal_data(docs, recipe.train_pii_detector(spark)).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th embedding using the graph index."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), _sample_query_vectors(vectors))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, reporting each one's size and checksum."""
    content = nvl("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        *recipe.SHARD_DIMENSIONS,
    )
    return assign_shards(docs, recipe.SHARD_DIMENSIONS, recipe.N_SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("rows").alias("law"), "shard", "slot"),
        *(lit(None).cast("int").alias("grown_shard"), "curve_index"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with source size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed_df = recipe.mix_documents(docs, keep=["doc_id", "source"])
    sampled_size = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "inclusion"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 integer inner products for every 100th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, _sample_query_vectors(vectors))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page. Rule-labelled URLs train the classifier for the rest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_url_model(apply_rules(pages, recipe.URL_RULES))
    classified_df = classify_urls(pages, recipe.URL_RULES, model)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence ID and offset of each document piece."""
    pieces = recipe.pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that support it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, recipe.train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        recipe.is_label_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(col("vec_id") % 100 == 0)
