"""Tokenize text with public tokenizer files, encoding each distinct word only once per worker.

Token ID columns are binary: little-endian unsigned 32-bit integers that `numpy.frombuffer` can read directly.
"""

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from papertone.llm.arrays import Ragged, iter_text_slices
from papertone.llm.frames import WorkerSingleton, sanitize_text
from papertone.llm.words import hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")
ASCII_SPACES = " \t\n\v\f\r"
PUNCTUATION = '!"),.:;?'

# Larger slices have a lower proportion of distinct words.
ENCODING_SLICE_BYTES = 4 << 20
WORDS_PER_CALL = 8192

# A worker clears its word cache above this size. Each entry adds a fixed overhead for its hash and position.
MAX_CACHE_BYTES = 80 << 20
BYTES_PER_ENTRY = 20

# Word-by-word encoding is used only if it leaves the token IDs of these texts unchanged.
PROBE_TEXTS = (
    "It's 12345 words,  two   spaces.\nA line.\n\n\tAnd (more)!\r\n x  ",
    'a.com, b,c self.get("d"); e:f? g!h',
    " é\u00a0 \u3000 e \u0301ΟΔΟΣ 日本語 ?\n",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def token_count(ids: Column | str, dtype: DTypeLike = TOKEN_ID_DTYPE) -> Column:
    """Return the number of tokens in each row of a binary token ID column."""
    return (F.octet_length(ids) / np.dtype(dtype).itemsize).cast("long")


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 encoded whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _build_byte_table(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


class WordCache:
    """Encodes texts by splitting them into words and caching each word's token IDs in flat arrays.

    `split_chars` selects which `ASCII_SPACES` and `PUNCTUATION` characters are delimiters. Texts are split before
    whitespace that follows non-whitespace, and before punctuation that follows an ASCII letter. `encode_words` must
    produce the same IDs for a whole text as for its parts encoded separately.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Ragged], split_chars: set[str]
    ):
        self._encode_words = encode_words
        self._is_space, self._is_mark = (
            _build_byte_table(split_chars & set(chars))
            for chars in (ASCII_SPACES, PUNCTUATION)
        )
        self._is_letter = _build_byte_table(ascii_letters)
        self._ends_space = _build_whitespace_suffix_table()
        self._forget()

    def _forget(self) -> None:
        """Reset the cache to one sentinel, the empty word with the maximum hash, so lookups stay in bounds."""
        self._hashes, self._rows = np.array(
            [np.iinfo(np.uint64).max], np.uint64
        ), np.zeros(1, np.int32)
        self._words, self._ids = pa.array([b""]), Ragged(
            np.empty(0, TOKEN_ID_DTYPE), np.zeros(2, np.int64)
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token IDs of UTF-8 encoded texts."""
        boundaries = self._cuts(texts)
        words = Ragged(texts.values, boundaries).to_arrow().dictionary_encode()
        cache_rows = self._rows_of(words.dictionary)
        ids = self._ids.take(cache_rows).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        candidates = np.flatnonzero(data < ord("A"))
        prev2_byte, prev_byte, byte = (
            data.take(candidates - lag, mode="clip") for lag in (2, 1, 0)
        )
        ends_word = self._is_space[byte] & ~self._ends_space[prev2_byte, prev_byte]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            candidates[ends_word | (self._is_mark[byte] & self._is_letter[prev_byte])]
        ] = True
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each distinct word's cache row, inserting misses. Hash lookups are verified by comparing bytes."""
        if (
            BYTES_PER_ENTRY * len(self._words)
            + self._words.nbytes
            + self._ids.values.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        word_bytes = Ragged.from_arrow(words)
        hashes = hash_spans(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
        )
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]
        if len(misses := np.flatnonzero(pc.not_equal(self._words.take(rows), words))):
            rows[misses], new_words = len(self._words) + np.arange(
                len(misses)
            ), words.take(misses)
            batches = batched(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False),
                WORDS_PER_CALL,
            )
            self._ids = Ragged.stacked(
                [
                    self._ids,
                    *(
                        self._encode_words(list(b)).astype(TOKEN_ID_DTYPE)
                        for b in batches
                    ),
                ]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], rows[misses])
        rows_in_input_order = np.empty_like(rows)
        rows_in_input_order[order] = rows
        return rows_in_input_order


def _load(definition: str, special_strings_as_text: bool) -> WordCache:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_strings_as_text

    def encode(texts: list[str]) -> Ragged:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy())

    probes = [
        *PROBE_TEXTS,
        *(
            f"a  {token.content}  b"
            for token in tokenizer.get_added_tokens_decoder().values()
        ),
    ]
    for split_chars in (ASCII_SPACES + PUNCTUATION, ASCII_SPACES, " "):
        cache = WordCache(encode, set(split_chars))
        if np.array_equal(
            cache.encode(Ragged.from_arrow(pa.array(probes))).values,
            encode(probes).values,
        ):
            return cache
    return WordCache(encode, set())


@dataclass(frozen=True)
class DocumentTokenizer:
    """Wraps a `tokenizers` tokenizer and appends `end_id` to every document. Null text is treated as empty."""

    cache: WorkerSingleton
    n_ids: int
    end_id: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        end_id: int,
        special_strings_as_text: bool = False,
    ) -> "DocumentTokenizer":
        """Load a tokenizer from a JSON file. Its content is broadcast, so executors do not need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            WorkerSingleton(spark, _load, definition, special_strings_as_text),
            max(max_id, end_id) + 1,
            end_id,
        )

    @property
    def bits(self) -> int:
        """The minimum bit width needed to represent every token ID."""
        return max(self.n_ids - 1, 1).bit_length()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token IDs for a slice of texts. Runs inside a Spark task."""
        return self.cache.get().encode(texts).framed([], [self.end_id])

    def token_ids(
        self, text: Column | str, dtype: DTypeLike = TOKEN_ID_DTYPE
    ) -> Column:
        """Tokenize a text column into a binary column of token IDs."""

        @F.arrow_udf("binary")
        def tokenize(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, ENCODING_SLICE_BYTES)
            return pa.concat_arrays(
                [
                    self.encode(text_slice).astype(dtype).to_arrow()
                    for text_slice in slices
                ]
            )

        return tokenize(sanitize_text(text))
