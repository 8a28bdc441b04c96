"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All but
the last return only the five columns of the ``documents`` schema. Every stage handles nulls,
duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from trialstar.llm import recipe
from trialstar.llm.mixing import explode_copies
from trialstar.llm.packing import assemble_sequences, pack_wide_pieces
from trialstar.llm.pii import redact
from trialstar.llm.simhash import drop_near_duplicates
from trialstar.llm.toxicity import drop_toxic
from trialstar.operators.checkpoints import staged
from trialstar.session import get_session
from trialstar.sources.tables import write_table

COLUMNS = recipe.TABLE_COLUMNS["documents"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents. Identical texts get the same result; null counts as empty."""
    docs = docs.select(*COLUMNS)
    return drop_toxic(
        docs, recipe.train_toxicity_model(docs, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted = redact(docs.select(*COLUMNS), recipe.train_pii_detector(spark))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. A document appears up to three times with its original ID."""
    return explode_copies(recipe.mix_documents(docs, keep=COLUMNS)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into chunks and assign sequence positions. Null text yields one EOS token."""
    return pack_wide_pieces(recipe.pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training ``sequences`` and the ``pieces`` table that maps documents to them."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument("--output", required=True, help="the folder for the two tables")
    args = parser.parse_args()
    packed = run(get_session(), args.data)
    write_table(assemble_sequences(packed), args.output, "sequences")
    write_table(packed.drop("ids"), args.output, "pieces")


if __name__ == "__main__":
    main()
