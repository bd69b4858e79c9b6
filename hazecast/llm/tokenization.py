"""Tokenizer loading and word-level encoding, memoised per worker so that only uncached words are tokenized."""

import os
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from hazecast.llm.words import EncodedTexts, to_list_array, numbered, counts_to_offsets

MEMO_BYTES = 40 * 1024 * 1024
_WORD_BATCH_SIZE = 256
# In UTF-8, non-ASCII whitespace is either two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file on the driver; executors receive the tokenizer by broadcast."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class MemoizedFunction:
    """Caches the results of a vectorised string function, up to ``MEMO_BYTES``."""

    def __init__(self, result_type: pa.DataType):
        self._keys = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def results(
        self, distinct_keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        input_indices = pc.index_in(self._keys, distinct_keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        new_keys = distinct_keys.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._keys) + np.arange(len(new_keys))
        results = pa.concat_arrays([self._results, compute(new_keys)])
        if self._keys.nbytes + new_keys.nbytes + results.nbytes <= MEMO_BYTES:
            self._keys, self._results = (
                pa.concat_arrays([self._keys, new_keys]),
                results,
            )
        return results.take(cache_indices)


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether a tokenizer is byte-level and neither normalises text nor adds or strips spaces."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    consumes_whitespace = any(
        token.lstrip or token.rstrip or len(token.content.split()) != 1
        for token in added_tokens
    )
    return is_plain and tokenizer.normalizer is None and not consumes_whitespace


def spaced_words(texts: pa.Array) -> EncodedTexts:
    """Split texts before each space or newline that follows a character known not to be whitespace.

    No byte-level token spans such a boundary.
    """
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    text_buffer = pc.binary_join(to_list_array(np.array([0, len(texts)]), texts), "")[
        0
    ].as_buffer()
    data = np.frombuffer(text_buffer, np.uint8)
    boundaries = (
        np.flatnonzero(
            ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (data[:-1] > ord(" "))
        )
        + 1
    )
    may_follow_space = data.take(boundaries - 2, mode="clip") == _TWO_BYTE_SPACE_LEAD
    may_follow_space |= np.isin(
        data.take(boundaries - 3, mode="clip"), _THREE_BYTE_SPACE_LEADS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries[~may_follow_space]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), text_buffer
    )
    return numbered(to_list_array(np.searchsorted(boundaries, text_offsets), words))


class ByteLevelEncoder:
    """Encodes texts word by word, matching a byte-level tokenizer's ids for the full text without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        if not is_plain_byte_level(tokenizer):
            raise ValueError(
                "Expected a byte-level tokenizer that neither normalises text nor adds or strips spaces."
            )
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._tokenizer = tokenizer
        self._token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = (
                len(token.encode()) if token_id in added_tokens else len(token)
            )
        self._memo = MemoizedFunction(pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE)
        encodings = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            np.searchsorted(
                counts_to_offsets(self._token_bytes[token_ids]), word_offsets
            ),
            token_ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        words = spaced_words(texts)
        encoded = self._memo.results(words.vocabulary, self._encode_words)
        return words.expanded(encoded.offsets.to_numpy(), encoded.values.to_numpy())
