"""Toxicity scoring by k-nearest labelled neighbours, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, so neighbours over the full vocabulary would only match on topic.
Vectors are therefore restricted to discriminative terms: those found mostly in toxic examples.
Terms are words and their stems, so variants of an insult count together even if each one is rare.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    greatest,
    inline_outer,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from trialstar.llm.batches import (
    to_list_array,
    flatten_non_empty,
    map_texts,
    share,
    split_words,
)
from trialstar.llm.block_max import BlockMaxIndex
from trialstar.llm.calibration import Calibration
from trialstar.operators.checkpoints import checkpoint, staging
from trialstar.operators.lookup import lookup
from trialstar.operators.ordering import first_per_key

N_NEIGHBOURS = 15
MAX_EXAMPLES = 20_000
MAX_POSTINGS = 2_000_000
MIN_TOXIC_SHARE = 0.45
STEM_LENGTHS = (4, 5, 6)

_FOLDS = 5
# A text's full term list takes many times more memory than the text itself.
_TERM_BATCH_BYTES = 2**19
_STANDARD_ERRORS = 2
_VOTE_POWER = 3
# Prior weight for the non-toxic class, so that few or distant neighbours cannot decide the vote.
_VOTE_SMOOTHING = 1.0


class _Counts(NamedTuple):
    """Sparse document-term counts in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "_Counts":
        return _Counts(*(column[mask] for column in self))

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(np.bincount(self.rows, weights**2))[self.rows]


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: discriminative terms, their IDF, and indexed examples with ids and labels."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    stem_lengths: Sequence[int]
    calibration: Calibration = Calibration(slope=0.0, intercept=-np.inf)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity ``score`` and supporting ``evidence`` for each text."""
        counts, _ = _term_counts(texts, self.stem_lengths, self.vocabulary)
        rows, examples, cosines = neighbours = self.neighbours(counts)
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[examples], self.labels[examples], cosines],
            ["doc_id", "toxic", "cosine"],
        )
        scores = self.calibration(self.votes(*neighbours, len(texts)))
        return pa.StructArray.from_arrays(
            [scores, to_list_array(rows, evidence, len(texts))], ["score", "evidence"]
        )

    def neighbours(self, queries: _Counts) -> tuple[np.ndarray, ...]:
        """Return the query row, example index and cosine similarity of each nearest neighbour."""
        weights = queries.unit_weights(self.idf)
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start, end in pairwise(
            np.flatnonzero(np.diff(queries.rows, prepend=-1, append=-1))
        ):
            query = queries.terms[start:end], weights[start:end]
            examples, cosines = self.index.nearest(*query, self.n_neighbours)
            results.append(
                (np.full(len(examples), queries.rows[start]), examples, cosines)
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def votes(
        self, rows: np.ndarray, examples: np.ndarray, cosines: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return each row's toxic vote fraction, weighted heavily towards nearer neighbours."""
        weights = cosines**_VOTE_POWER
        toxic_votes = np.bincount(rows, weights * self.labels[examples], n_rows)
        return toxic_votes / (np.bincount(rows, weights, n_rows) + _VOTE_SMOOTHING)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    min_toxic_share: float = MIN_TOXIC_SHARE,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    stem_lengths: Sequence[int] = STEM_LENGTHS,
) -> ToxicityModel:
    """Index labelled documents, with document frequencies counted over all of ``docs``.

    Votes are calibrated by cross-validation, with held-out examples also excluded from term
    selection. Labels other than 0 and 1, and those with no matching document, are ignored. Examples
    are deduplicated by id and by text, and are toxic if any of their labels is. With no examples,
    every score is 0.

    Args:
        labels: DataFrame with ``doc_id`` and ``toxic`` columns.
        min_toxic_share: A term is discriminative if the lower confidence bound on the toxic
            fraction of examples containing it reaches this value. It should be well above the
            overall toxic rate. With 0, every term in the examples is used.
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of the id.
        max_postings: Maximum number of (example, term) pairs in the index, which is broadcast. This
            further limits the sample: whole examples are indexed until the next one does not fit.
        stem_lengths: Prefix lengths used for stemming. A word also yields its prefix of each of
            these lengths, provided it is at least that long.
    """
    with staging(_sample_examples(docs, labels, max_examples)) as examples:
        postings = _discriminative_postings(
            _build_postings(examples, stem_lengths), min_toxic_share
        )
        metadata, table = _collect_index(examples, postings, max_postings)
    terms = table["term"].combine_chunks().dictionary_encode()
    idf = _compute_idf(docs, terms.dictionary, stem_lengths)
    counts = _Counts(
        table["row"].to_numpy(), terms.indices.to_numpy(), table["n"].to_numpy()
    )
    doc_ids, toxic, folds = (
        metadata[name].to_numpy() for name in ("doc_id", "toxic", "fold")
    )

    def fit_excluding_fold(fold: int) -> tuple[ToxicityModel, _Counts]:
        selected = counts.where(table[f"tells_without_{fold}"].to_numpy())
        train = selected.where(folds[selected.rows] != fold)
        vocabulary = pc.if_else(
            np.isin(np.arange(len(idf)), train.terms), terms.dictionary, None
        )
        index = BlockMaxIndex(
            train.rows, train.terms, train.unit_weights(idf), len(idf)
        )
        model = ToxicityModel(
            vocabulary, idf, index, doc_ids, toxic, n_neighbours, stem_lengths
        )
        return model, selected.where(folds[selected.rows] == fold)

    votes = sum(
        model.votes(*model.neighbours(held_out), len(metadata))
        for model, held_out in map(fit_excluding_fold, range(_FOLDS))
    )
    model, _ = fit_excluding_fold(_FOLDS)
    return (
        replace(model, calibration=Calibration.fit(votes, toxic))
        if len(metadata)
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``evidence`` columns, without a shuffle.

    The score is the probability that ``text`` is toxic, and depends on no other column. The
    evidence lists the voting neighbours, nearest first, with ``doc_id``, ``toxic`` and ``cosine``.
    Ties are broken by index order. A text with no discriminative terms, such as a null or empty
    one, has no evidence and is scored with the toxic rate of such examples.
    """
    scored = docs.withColumn("score", _prediction_column(docs, model))
    return scored.withColumns(
        {"score": col("score.score"), "evidence": col("score.evidence")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged."""
    return docs.where(_prediction_column(docs, model)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    schema = (
        "score double, evidence array<struct<doc_id long, toxic int, cosine double>>"
    )
    return map_texts(lambda texts: broadcast_model.value.judge(texts), schema)


def _term_counts(
    texts: pa.Array, stem_lengths: Sequence[int], vocabulary: pa.Array | None = None
) -> tuple[_Counts, pa.Array]:
    """Count the terms in each text, restricted to ``vocabulary`` if given."""
    rows, words = split_words(texts)
    word_dict = words.cast(pa.string()).dictionary_encode()
    word_indices, terms = _extract_terms(word_dict.dictionary, stem_lengths)
    if vocabulary is None:
        vocabulary = terms.unique()
    ids = pc.index_in(terms, vocabulary)
    in_vocab = np.flatnonzero(ids.is_valid())
    in_vocab = in_vocab[np.argsort(word_indices[in_vocab], kind="stable")]
    id_lists = to_list_array(
        word_indices[in_vocab], ids.take(in_vocab), len(word_dict.dictionary)
    ).take(word_dict.indices)
    pairs = (
        rows[pc.list_parent_indices(id_lists).to_numpy()] << 32
        | id_lists.flatten().to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return _Counts(*np.divmod(pairs, 2**32), counts), vocabulary


def _extract_terms(
    words: pa.Array, stem_lengths: Sequence[int]
) -> tuple[np.ndarray, pa.Array]:
    """Return the source word indices and terms: lowercased alphanumeric tokens and their stems."""
    split = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    token_to_word, tokens = flatten_non_empty(split)
    lengths = pc.utf8_length(tokens).to_numpy()
    word_indices, terms = [token_to_word], [tokens]
    for length in stem_lengths:
        is_long_enough = lengths >= length
        stems = pc.utf8_slice_codeunits(tokens.filter(is_long_enough), 0, length)
        word_indices.append(token_to_word[is_long_enough])
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(word_indices), pa.concat_arrays(terms)


def _term_count_lists(texts: pa.Array, stem_lengths: Sequence[int]) -> pa.Array:
    (rows, terms, counts), vocabulary = _term_counts(texts, stem_lengths)
    return to_list_array(
        rows,
        pa.StructArray.from_arrays([vocabulary.take(terms), counts], ["term", "n"]),
        len(texts),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts with ``doc_id``, ``toxic`` and ``fold``."""
    sampled_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    deduped_by_id = first_per_key(hashed, ["doc_id"], ["text_hash"])
    return first_per_key(
        deduped_by_id, ["text_hash"], [desc("toxic"), "doc_id"]
    ).select(
        col("doc_id").cast("long"),
        "toxic",
        pmod("text_hash", lit(_FOLDS)).alias("fold"),
        "text",
    )


def _build_postings(examples: DataFrame, stem_lengths: Sequence[int]) -> DataFrame:
    """Return one row per example and ``term``, with the term count ``n``."""
    count_terms = partial(_term_count_lists, stem_lengths=stem_lengths)
    terms = map_texts(
        count_terms, "array<struct<term string, n long>>", _TERM_BATCH_BYTES
    )
    return examples.select("doc_id", "toxic", "fold", inline_outer(terms)).dropna(
        subset="term"
    )


def _discriminative_postings(postings: DataFrame, min_toxic_share: float) -> DataFrame:
    """Keep the postings whose term is discriminative in at least one training split.

    Each split holds out one fold. The extra fold ``_FOLDS`` is empty, so its split has all the data.
    """
    flags = {}
    for fold in range(_FOLDS + 1):
        is_train = col("fold") != fold
        lower_bound = _wilson_bound(
            count_if(is_train & (col("toxic") == 1)), count_if(is_train)
        )
        flags[f"tells_without_{fold}"] = lower_bound >= min_toxic_share
    term_flags = postings.groupBy("term").agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    selected = term_flags.where(greatest(*flags))
    return checkpoint(
        lookup(postings.select("doc_id", "term", "n"), selected, "term", "inner")
    )


def _wilson_bound(n_toxic: Column, n: Column) -> Column:
    z = _STANDARD_ERRORS
    margin = z * sqrt(try_divide(n_toxic * (n - n_toxic), n) + z**2 / 4)
    return zeroifnull((n_toxic + z**2 / 2 - margin) / (n + z**2))


def _collect_index(
    examples: DataFrame, postings: DataFrame, max_postings: int
) -> tuple[pa.Table, pa.Table]:
    """Collect metadata for the examples that fit the index, and their postings in the same order.

    Examples are sorted by their most frequent term, so that similar ones share blocks and the
    block-max bounds are tight.
    """
    summaries = postings.groupBy("doc_id").agg(
        count("*").alias("n_postings"),
        max_by("term", struct("n", "term")).alias("main_term"),
    )
    meta = (
        examples.drop("text")
        .join(summaries, "doc_id", "left")
        .fillna({"n_postings": 0})
    )
    meta = meta.withColumn("draw", xxhash64("doc_id")).toArrow().sort_by("draw")
    meta = meta[
        : sum(n <= max_postings for n in accumulate(meta["n_postings"].to_pylist()))
    ]
    table = postings.where(
        xxhash64("doc_id") <= lit(pc.max(meta["draw"]).as_py())
    ).toArrow()
    meta = meta.sort_by("main_term")
    table = table.append_column("row", pc.index_in(table["doc_id"], meta["doc_id"]))
    return meta, table.sort_by([("row", "ascending"), ("term", "ascending")])


def _compute_idf(
    docs: DataFrame, vocabulary: pa.Array, stem_lengths: Sequence[int]
) -> np.ndarray:
    """Compute the smoothed IDF of each term over all rows of ``docs``."""
    broadcast_vocab = share(docs.sparkSession, vocabulary)

    def extract_term_ids(texts: pa.Array) -> pa.Array:
        (rows, terms, _), _ = _term_counts(texts, stem_lengths, broadcast_vocab.value)
        return to_list_array(rows, terms, len(texts))

    ids = docs.select(
        explode_outer(map_texts(extract_term_ids, "array<long>")).alias("term")
    )
    counts = ids.groupBy("term").count().dropna().toArrow()
    doc_freq = np.bincount(
        counts["term"].to_numpy(), counts["count"].to_numpy(), len(vocabulary)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freq))
