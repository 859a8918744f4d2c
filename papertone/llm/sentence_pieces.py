"""Encode and decode columns exactly as a SentencePiece BPE model does, using vectorized merge passes.

All uncached words in a slice of texts are stored in one flat symbol array. Each pass finds every word's best pair
with a segmented minimum, merges its leftmost occurrence in all words at once, and compacts the array. Words with
no mergeable pairs left are removed, and passes repeat until the array is empty.
"""

import heapq
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    slice_bounds,
    iter_text_slices,
)
from papertone.llm.frames import WorkerSingleton, sanitize_text
from papertone.llm.tokenization import (
    ASCII_SPACES,
    ENCODING_SLICE_BYTES,
    PUNCTUATION,
    TOKEN_ID_DTYPE,
    WordCache,
)

# The whitespace marker, piece types and BPE model type used in SentencePiece model files.
SPACE_SIGN = "\u2581"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

N_CODE_POINTS = 0x110000
NO_PAIR = (1 << 30) - 1

# A word needs one pass per merge, so the rare words with more symbols than this use a heap instead.
MAX_PASS_SYMBOLS = 256


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


@dataclass(frozen=True)
class ModelSettings:
    """The settings stored in a model file alongside its vocabulary."""

    begin_id: int
    end_id: int
    adds_space: bool
    unknown_text: bytes

    @classmethod
    def parse(cls, model: bytes) -> "ModelSettings":
        """Parse the settings, raising `ValueError` for a model whose output cannot be reproduced."""
        fields = dict(_iter_protobuf_fields(model))
        trainer = dict(_iter_protobuf_fields(fields.get(2, b"")))
        normalizer = dict(_iter_protobuf_fields(fields.get(3, b"")))
        # Field numbers and defaults come from the SentencePiece protobuf schema.
        requirements = {
            "use BPE": trainer.get(3) == BPE,
            "fall back to bytes": trainer.get(35),
            "put spaces before words": not trainer.get(24) and normalizer.get(5, 1),
            "leave characters and spaces as they are": not normalizer.get(2)
            and not normalizer.get(4, 1),
            "have begin and end ids": max(trainer.get(41, 1), trainer.get(42, 2))
            < 1 << 31,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")
        unknown_text = trainer.get(44, " ⁇ ".encode())
        return cls(
            trainer.get(41, 1),
            trainer.get(42, 2),
            bool(normalizer.get(3, 1)),
            unknown_text,
        )


class MergeTable:
    """BPE merge rules over integer symbols: piece ids first, followed by out-of-vocabulary code points."""

    def __init__(self, vocab: dict[str, tuple[int, float]], n_pieces: int):
        self.n_symbols = n_pieces + N_CODE_POINTS
        self.character_symbols = np.arange(n_pieces, self.n_symbols)
        symbols = {
            character: n_pieces + ord(character)
            for piece in vocab
            for character in piece
        }
        symbols |= {piece: piece_id for piece, (piece_id, _) in vocab.items()}
        # Pieces with equal scores share a rank, so ties are broken by position alone.
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted({s for _, s in vocab.values()}, reverse=True)
            )
        }
        merges = [(self.n_symbols**2, NO_PAIR, 0)]
        for piece, (piece_id, score) in vocab.items():
            if len(piece) == 1:
                self.character_symbols[ord(piece)] = piece_id
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in symbols and right in symbols:
                    merges.append(
                        (
                            symbols[left] * self.n_symbols + symbols[right],
                            ranks[score],
                            piece_id,
                        )
                    )
        self._pairs, self._ranks, self._merged = np.array(sorted(merges)).T.copy()
        self._by_pair = {pair: (rank, merged) for pair, rank, merged in merges}

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's row in the merge table, or -1 (the sentinel row) if it cannot be merged."""
        pairs = left * self.n_symbols + right
        rows = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[rows] == pairs, rows, -1)

    def merge(self, words: Ragged) -> Ragged:
        """Apply merges to each word until none remain, taking the best-ranked pair first and the leftmost on ties."""
        is_long = words.lengths > MAX_PASS_SYMBOLS
        word_indices = words.owners
        is_short = ~is_long[word_indices]
        finished = [
            (word_indices[:0], word_indices[:0]),
            *self._passes(words.values[is_short], word_indices[is_short]),
        ]
        for word_index in np.flatnonzero(is_long):
            symbols = self._merge_by_heap(words[word_index].tolist())
            finished.append((np.array(symbols), np.full(len(symbols), word_index)))
        symbols, word_indices = map(np.concatenate, zip(*finished, strict=True))
        return Ragged(
            symbols[np.argsort(word_indices, kind="stable")],
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )

    def _passes(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair per word in each pass, yielding the symbols and word indices of the finished words."""
        merge_rows = np.full(len(symbols), -1)
        changed = np.arange(len(symbols))
        while len(symbols):
            # `merge_rows` caches the lookup for the pair starting at each symbol. Refresh it only next to a merge.
            merge_rows[changed] = -1
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word_indices[changed] == word_indices[changed + 1]]
            merge_rows[changed] = self._find(symbols[changed], symbols[changed + 1])

            bounds = run_offsets(word_indices)
            best = np.minimum.reduceat(
                self._ranks[merge_rows] << 32 | np.arange(len(symbols)), bounds[:-1]
            )
            has_merge = best >> 32 != NO_PAIR
            keep_mask = np.repeat(has_merge, np.diff(bounds))
            yield symbols[~keep_mask], word_indices[~keep_mask]

            left = best[has_merge] & 0xFFFFFFFF
            symbols[left], keep_mask[left + 1] = self._merged[merge_rows[left]], False
            active = np.flatnonzero(keep_mask)
            symbols = symbols[active]
            word_indices = word_indices[active]
            merge_rows = merge_rows[active]
            left = np.searchsorted(active, left)
            changed = np.concatenate([left, left[left > 0] - 1])

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        n, heap = len(symbols), []
        prev_index = list(range(-1, n))
        next_index = list(range(1, n + 1))

        def find_merge(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] is None or next_index[left] == n:
                return None
            return self._by_pair.get(
                symbols[left] * self.n_symbols + symbols[next_index[left]]
            )

        def push_candidate(left: int) -> None:
            if candidate := find_merge(left):
                heapq.heappush(heap, (candidate[0], left, candidate))

        for left in range(n):
            push_candidate(left)
        while heap:
            _, left, candidate = heapq.heappop(heap)
            if find_merge(left) == candidate:
                right = next_index[left]
                symbols[left], symbols[right] = candidate[1], None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]


class PieceCodec:
    """Executor-side codec that converts slices of texts to and from token ids."""

    def __init__(self, model: bytes):
        self.settings = ModelSettings.parse(model)
        vocab = {}
        surfaces = []
        self._byte_ids = np.zeros(256, np.int64)
        for piece_id, piece in enumerate(
            dict(_iter_protobuf_fields(value))
            for field, value in _iter_protobuf_fields(model)
            if field == 1
        ):
            text, piece_type = piece[1].decode().replace(SPACE_SIGN, " "), piece.get(
                3, NORMAL
            )
            if piece_type == NORMAL:
                vocab[text] = piece_id, struct.unpack("<f", piece.get(2, bytes(4)))[0]
                surfaces.append(text.encode())
            elif piece_type == BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type in (UNKNOWN, CONTROL):
                surfaces.append(
                    self.settings.unknown_text if piece_type == UNKNOWN else b""
                )
            else:
                raise ValueError(
                    "the model must not have user-defined or unused pieces"
                )
        self._surfaces = Ragged.from_arrow(pa.array(surfaces))
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [piece_id for text, (piece_id, _) in vocab.items() if text[0] == " "]
        ] = True
        self._table = MergeTable(vocab, len(surfaces))
        # It is safe to split between characters that are never adjacent in a piece, since no merge spans them.
        bigrams = {pair for text in vocab for pair in pairwise(text)}
        spaces = set(ASCII_SPACES) - {
            right for left, right in bigrams if not left.isspace()
        }
        punctuation = set(PUNCTUATION) - {
            right for left, right in bigrams if left.isalpha()
        }
        self.words = WordCache(self._encode_words, spaces | punctuation)

    def _encode_words(self, words: list[str]) -> Ragged:
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        merged = self._table.merge(
            Ragged(
                self._table.character_symbols[characters], lengths_to_offsets(lengths)
            )
        )
        # Byte fallback: encode an out-of-vocabulary character as the ids of its UTF-8 bytes.
        code_points = merged.values - len(self._surfaces)
        is_unknown = code_points >= 0
        widths = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") + 1
        fallback_bytes = (
            code_points[is_unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(merged.values, widths)
        ids[np.repeat(is_unknown, widths)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return Ragged(ids, lengths_to_offsets(widths)[merged.offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        if len(ids.values) and ids.values.max() >= len(self._surfaces):
            raise ValueError(f"the model has no id {ids.values.max()}")
        has_surface = self._surfaces.lengths[ids.values] > 0
        ids = ids.where(has_surface)
        follows_control = np.append(False, ~has_surface)[:-1][has_surface]
        surfaces = self._surfaces.take(ids.values)
        # A UTF-8 sequence cannot span a control token, so invalidate a continuation byte that follows one.
        post_control_offsets = surfaces.offsets[:-1][follows_control]
        surfaces.values[
            post_control_offsets[surfaces.values[post_control_offsets] & 0xC0 == 0x80]
        ] = 0xFF
        texts = Ragged(surfaces.values, surfaces.offsets[ids.offsets])
        if self.settings.adds_space:
            row_starts = ids.offsets[:-1][ids.lengths > 0]
            keep_mask = np.ones(len(texts.values), bool)
            keep_mask[
                surfaces.offsets[row_starts[self._opens_word[ids.values[row_starts]]]]
            ] = False
            texts = texts.where(keep_mask)
        try:
            return texts.to_arrow(pa.string())
        except pa.ArrowInvalid:
            # Emit one replacement character per invalid UTF-8 byte.
            replacements = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
            rows = texts.to_arrow().to_pylist()
            return pa.array(
                [
                    row.decode(errors="surrogateescape").translate(replacements)
                    for row in rows
                ],
                pa.string(),
            )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model with byte fallback and without character normalization."""

    codec: WorkerSingleton
    settings: ModelSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a `.model` file. Its contents are broadcast, so executors do not need a local copy."""
        model = Path(path).read_bytes()
        return cls(
            WorkerSingleton(spark, PieceCodec, model), ModelSettings.parse(model)
        )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    output: str = "ids",
    add_bos_eos: bool = True,
) -> DataFrame:
    """Tokenize each full text and add its ids as a binary column of little-endian unsigned 32-bit integers.

    Null or empty text produces only the BOS and EOS ids, if enabled. All rows, including duplicates, and all other
    columns are preserved. An existing column with the name given by `output` is overwritten.
    """
    settings = model.settings
    special_ids = ([settings.begin_id], [settings.end_id]) if add_bos_eos else ([], [])

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        word_cache = model.codec.get().words
        slices = iter_text_slices(texts, ENCODING_SLICE_BYTES)
        return pa.concat_arrays(
            [
                word_cache.encode(text_slice).framed(*special_ids).to_arrow()
                for text_slice in slices
            ]
        )

    normalized = F.concat(
        F.lit(" " * settings.adds_space),
        F.replace(sanitize_text(text_col), F.lit(SPACE_SIGN), F.lit(" ")),
    )
    return docs.withColumn(output, encode(F.when(F.col(text_col) != "", normalized)))


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids_col: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each row's token ids into a text column. Control tokens are skipped, and null input decodes to ''.

    An out-of-vocabulary id fails the job. Rows and other columns are handled as in `encode_pieces`.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = model.codec.get()
        bounds = slice_bounds(Ragged.from_arrow(ids).lengths)
        return pa.concat_arrays(
            [
                codec.decode(Ragged.from_arrow(ids[start:end], TOKEN_ID_DTYPE))
                for start, end in bounds
            ]
        )

    return docs.withColumn(output, decode(ids_col))
