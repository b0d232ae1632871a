"""Batch encoding of text into token ids using a ``tokenizers`` file."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cubemill.llm.batches import (
    MIB,
    lengths_to_bounds,
    byte_lengths,
    slice_by_size,
    split_words,
)

ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL = 2048
_REMEMBERED_BYTES = 48 * MIB
_SEPARATOR = " ` "

# The concatenated token ids of a batch of texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings. Texts are encoded without special tokens, then ``end_id`` is appended.

    Set ``by_word`` if the tokenizer discards whitespace and tokenizes each word independently.
    Words are then encoded once and cached, which produces the same ids many times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False

    def shipped(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the tokenizer file from the driver and return an encoder getter for tasks.

        Python workers retain broadcast values between tasks, so the word cache is reused too.
        """
        definition = Path(self.tokenizer_file).read_text(encoding="utf-8")
        broadcast = spark.sparkContext.broadcast({"definition": definition})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    self, broadcast.value["definition"]
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Per-process tokenizer configured by an :class:`Encoding`."""

    def __init__(self, encoding: Encoding, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = encoding.by_word
        self._end = np.array([encoding.end_id], ID_TYPE)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._narrow_type = (
            pa.uint16() if self._tokenizer.get_vocab_size() < 2**16 else pa.uint32()
        )
        self._divider, _ = self._each([_SEPARATOR])
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode(self._words, self._each)

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, followed by ``end_id``. Nulls are treated as empty."""
        if self._by_word:
            words, codes, bounds = split_words(texts)
            encoded = self._recall(words.cast(pa.string()))
        else:
            codes = np.arange(len(texts))
            bounds = np.arange(len(texts) + 1)
            encoded = self._encode(texts.fill_null(""), self._each)
        for chunk in slice_by_size(byte_lengths(texts), MIB):
            offsets = bounds[chunk.start : chunk.stop + 1]
            tokens = encoded.take(codes[offsets[0] : offsets[-1]])
            ids = tokens.values.to_numpy()
            splits = tokens.offsets.to_numpy()[offsets - offsets[0]]
            for start, stop in pairwise(splits.tolist()):
                yield np.concatenate([ids[start:stop], self._end])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words. Cache misses are encoded and cached if they fit."""
        positions = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        new_words = words.filter(is_new := cache_indices < 0)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode(new_words, self._joined)]
        )
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode(
        self, texts: pa.Array, encode_fn: Callable[[list[str]], _Encoded]
    ) -> pa.ListArray:
        encoded_chunks = [self._each([])]
        for chunk in slice_by_size(byte_lengths(texts), _BYTES_PER_CALL):
            encoded_chunks.append(
                encode_fn(texts[chunk].to_numpy(zero_copy_only=False).tolist())
            )
        ids, lengths = map(np.concatenate, zip(*encoded_chunks))
        return pa.ListArray.from_arrays(
            lengths_to_bounds(lengths), pa.array(ids, self._narrow_type)
        )

    def _each(self, texts: list[str]) -> _Encoded:
        encoded_batch = self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )
        ids = chain.from_iterable(encoded.ids for encoded in encoded_batch)
        return np.fromiter(ids, ID_TYPE), np.fromiter(map(len, encoded_batch), np.int64)

    def _joined(self, words: list[str]) -> _Encoded:
        """Encode words as one delimited string, or individually if any contains the separator."""
        ids, _ = self._each([_SEPARATOR.join(["", *words, ""])])
        separator_positions = np.flatnonzero(
            (ids[:, None] == self._divider).any(axis=1)
        )
        if len(separator_positions) != len(words) + 1:
            return self._each(words)
        return np.delete(ids, separator_positions), np.diff(separator_positions) - 1
