"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fareweather.frames import named
from fareweather.llm.texts import TOKEN_TABLE, TokenizedTexts, iter_text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_BYTES = 16 << 20
_WORDS_PER_ENCODE_CALL = 256
_BLOCK_BYTES = 2 << 20
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?]'
_PROBE_TEXT = f"It's  one,\ttwo\n\nTHREE: 12.5% (déjà)\r\n{_LATIN_LETTERS}{_TRAILING_PUNCTUATION}\x0b\x0c. "


def default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize (doc_id, text) rows and return doc_id, piece, start, length and ids per chunk.

    Each text is encoded in full and followed by ``eos_token_id``. Only documents that exceed
    ``capacity`` are split, into full chunks and a remainder. ``ids`` contains little-endian uint32
    values. The tokenizer file is read on the driver and broadcast to the executors.

    Null or empty text produces one chunk containing only ``eos_token_id``. Duplicate rows and null
    ids are processed normally, other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches, size=_BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            row_indices, starts, chunks = [], [], []
            for row, ids in enumerate(encoder.encode(block["text"])):
                ids += eos_bytes
                for start in range(0, len(ids) // bytes_per_id, capacity):
                    row_indices.append(row)
                    starts.append(start)
                    chunks.append(
                        ids[start * bytes_per_id : (start + capacity) * bytes_per_id]
                    )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": pa.array(
                        [start // capacity for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": [len(chunk) // bytes_per_id for chunk in chunks],
                    "ids": chunks,
                }
            )

    texts_df = docs.select(
        named(doc_id="bigint(doc_id)", text="coalesce(string(text), '')")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word when this does not change the output.

    Caching requires a tokenizer that drops whitespace, ignores case and marks the end of each word.
    This is checked with a probe text. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = _WordTokenCache()
        self._rests = _WordTokenCache()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(word_suffix)
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[list(vocabulary.values())] = [
                token.endswith(word_suffix) for token in vocabulary
            ]
            self._for_normalised = Tokenizer(self._tokenizer.model)
            self._for_normalised.pre_tokenizer = self._tokenizer.pre_tokenizer
            self._by_word = self.encode(pa.array([_PROBE_TEXT])) == self._encode_each(
                [_PROBE_TEXT]
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = TokenizedTexts(texts, TOKEN_TABLE)
        dict_encoded = words.strings().dictionary_encode()
        letters, remainders = _split_plain_words(dict_encoded.dictionary)
        ids_by_word = pc.binary_join_element_wise(
            self._letters.look_up(letters, self._encode_letters),
            self._rests.look_up(remainders, self._encode_each),
            b"",
        )
        _, word_offsets, data = (
            ids_by_word.cast(pa.large_binary()).take(dict_encoded.indices).buffers()
        )
        text_offsets = np.frombuffer(word_offsets, np.int64)[words.bounds].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(text_offsets)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode lowercase words in batches and split the token ids at end-of-word markers."""
        batch_starts = range(0, len(words), _WORDS_PER_ENCODE_CALL)
        batch_texts = (
            " ".join(words[start : start + batch_starts.step]) for start in batch_starts
        )
        data = b"".join(_ids(self._for_normalised, text) for text in batch_texts)
        is_word_end = self._ends_word[np.frombuffer(data, ID_TYPE)]
        end_offsets = (np.flatnonzero(is_word_end) + 1) * ID_TYPE.itemsize
        return [data[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [_ids(self._tokenizer, text) for text in texts]


class _WordTokenCache:
    """A size-bounded cache of token ids for recent words, backed by two Arrow arrays."""

    def __init__(self) -> None:
        self._clear()

    def look_up(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHED_BYTES:
            self._clear()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_words = self._words[num_cached:].to_numpy(zero_copy_only=False).tolist()
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(encode(new_words), pa.binary())]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _clear(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([b""])


def _ids(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE).tobytes()


def _split_plain_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into lowercased Latin letters and a remainder of trailing punctuation.

    Words that do not have this form are returned unchanged as the remainder.
    """
    letters = pc.utf8_rtrim(words, _TRAILING_PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LATIN_LETTERS)
    combined_length = pc.add(pc.binary_length(letters), pc.binary_length(punctuation))
    is_plain = pc.equal(combined_length, pc.binary_length(words))
    return pc.if_else(is_plain, pc.utf8_lower(letters), ""), pc.if_else(
        is_plain, punctuation, words
    )
