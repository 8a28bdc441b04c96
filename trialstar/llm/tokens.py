"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer
from tokenizers import Tokenizer

from trialstar.llm.batches import (
    offsets_and_bytes,
    map_texts,
    share,
    expand_ranges,
    iter_text_slices,
)
from trialstar.llm.positions import pack_row_without, unpack_row

ID_BYTES = 4

_IDS = pa.list_(pa.uint32())
_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 48 * 2**20
_ENCODED_BYTES = 2**14
_WORDS_PER_LINE = 100

# Latin-1 letters whose case mapping and Unicode normalization are context-independent.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = f" {_LETTERS}{_PUNCTUATION} It's  one,\ttwo.\n\nTHREE 45 "


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` set in the environment."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split it if over ``max_length``.

    A null or empty text yields one chunk containing only ``eos_id``. Duplicate rows are each
    chunked separately.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the submitting machine.

    Returns:
        One row per chunk, with all input columns except ``text``, plus ``piece`` (zero-based chunk
        index), ``start`` (token offset in the text), ``length`` and ``ids`` (little-endian uint32).
        These replace any existing columns of the same name.
    """
    encoder = share(
        docs.sparkSession, _Encoder(Path(tokenizer_file).read_text("utf-8"))
    )
    chunks = map_texts(
        lambda texts: _split_into_chunks(
            encoder.value.encode(texts), eos_id, max_length
        ),
        "array<binary>",
        _SLICE_BYTES,
    )
    return unpack_row(
        docs.select(
            pack_row_without(docs, "text"),
            posexplode_outer(chunks).alias("piece", "ids"),
        ),
        piece=col("piece"),
        start=col("piece").cast("long") * max_length,
        length=expr(f"octet_length(ids) div {ID_BYTES}"),
        ids=col("ids"),
    )


def _split_into_chunks(encoded: pa.Array, eos_id: int, max_length: int) -> pa.Array:
    """Append ``eos_id`` to each text's token ids and split them into binary chunks."""
    bounds = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), bounds[1:], eos_id).astype(
        "<u4", copy=False
    )
    lengths = np.diff(bounds) + 1
    n_chunks = -(-lengths // max_length)
    chunk_indices = expand_ranges(np.zeros_like(n_chunks), n_chunks)
    starts = (
        np.repeat(np.cumsum(lengths) - lengths, n_chunks) + chunk_indices * max_length
    )
    offsets = pa.array(np.append(starts, len(ids)) * ID_BYTES, pa.int32()).buffers()[1]
    chunks = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, pa.py_buffer(ids)]
    )
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(n_chunks)), chunks)


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when that cannot change the output.

    Caching requires a tokenizer that uses an end-of-word suffix, drops whitespace, ignores case and
    splits punctuation from letters. This is checked up front; other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS)}
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        )
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_word = bool(suffix) and self._by_word(probe).equals(
            self._one_by_one(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        return self._by_word(texts) if self.goes_by_word else self._one_by_one(texts)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        offsets, content = offsets_and_bytes(texts)
        text_bytes = np.frombuffer(content, np.uint8)
        is_boundary = np.append(
            True, (text_bytes == ord(" ")) | (text_bytes == ord("\n"))
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        word_dict = words.dictionary_encode()
        ids = self._of_words(pc.ascii_rtrim(word_dict.dictionary, " \n")).take(
            word_dict.indices
        )
        return _concat_lists(ids, np.searchsorted(word_offsets, offsets))

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode words, lowercasing alphabetic ones and splitting off their final punctuation."""
        is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        normalized = pc.if_else(
            is_alpha, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_alpha, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([normalized, punctuation]).dictionary_encode()
        interleaved = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        return _concat_lists(
            self._recalled(parts.dictionary).take(interleaved),
            2 * np.arange(len(words) + 1),
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache, evicting all other words if it overflows."""
        positions = pc.index_in(self._remembered["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        is_alpha = np.array(
            pc.match_substring_regex(words.take(misses), f"^[{_LETTERS}]+$"), bool
        )
        alpha = misses[is_alpha]
        non_alpha = misses[~is_alpha]
        order = np.concatenate([hits, alpha, non_alpha])
        new_ids = [
            self._together(words.take(alpha)),
            self._one_by_one(words.take(non_alpha)),
        ]
        cached_ids = self._remembered["ids"].filter(positions.is_valid())
        ids = pa.concat_arrays([*cached_ids.chunks, *new_ids]).take(
            pc.inverse_permutation(order)
        )

        new_entries = pa.table(
            {"word": words.take(order[len(hits) :]), "ids": pa.concat_arrays(new_ids)}
        )
        self._remembered = pa.concat_tables([self._remembered, new_entries])
        if self._remembered.nbytes > _REMEMBERED_BYTES:
            self._remembered = pa.table({"word": words, "ids": ids})
        return ids

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as lines (twice as fast), then split at end-of-word tokens."""
        starts = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        ids = self._one_by_one(
            pc.binary_join(pa.ListArray.from_arrays(starts, words), " ")
        ).values
        ends = np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parts = []
        for _, batch in iter_text_slices(texts, _ENCODED_BYTES):
            batch_texts = batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(parts)


def _concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
