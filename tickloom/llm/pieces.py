"""Exact backtracking encoder and batch decoder for SentencePiece BPE models.

A sequence of pieces is a valid BPE encoding if and only if each adjacent pair is the BPE encoding
of its concatenated text. The encoder therefore never runs BPE merges over a whole text. It takes
the longest Aho-Corasick match at the current position, falls back to shorter pieces until one is
compatible with the previous piece, and backtracks if none is. A bitfield of failed positions keeps
the search linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from tickloom.llm.support.arrays import (
    TOKEN_ID_DTYPE,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from tickloom.llm.support.fragments import FragmentCache
from tickloom.llm.support.tasks import Columns, map_batches
from tickloom.llm.support.texts import TextBuffer, to_utf8_bytes, split_batches

_PAIR_CACHE_SIZE = 1 << 18
_SPACE_MARK_BYTES = SPACE_MARK.encode()
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model_path: str, framed: bool = True, decoded: bool = False
) -> DataFrame:
    """Encode each row into ``doc_id`` and ``ids``, adding BOS and EOS ids if ``framed``.

    If ``decoded`` is set, the ids are also decoded into a ``text`` column in the same pass. Null
    texts are treated as empty and produce no content tokens. Texts are never truncated. Rows with
    null ids and duplicate rows are encoded like any other row. Other columns are ignored.
    """
    model_bc = _broadcast_model(docs, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder, decoder = _load_codec(model_bc.value)
        for batch in split_batches(batches):
            ids, counts = encoder.encode(to_utf8_bytes(batch["text"]), framed)
            columns = [batch["doc_id"], to_binary(ids.astype(TOKEN_ID_DTYPE), counts)]
            yield [*columns, decoder.decode(ids, counts)] if decoded else columns

    schema = "doc_id long, ids binary" + ", text string" * decoded
    return map_batches(docs.select("doc_id", "text"), encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, and each invalid UTF-8 byte is replaced with U+FFFD.
    A token id outside the vocabulary raises an error.
    """
    model_bc = _broadcast_model(encoded, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        _, decoder = _load_codec(model_bc.value)
        for batch in split_batches(batches, "ids"):
            ids, counts = from_binary(batch["ids"].fill_null(b""), TOKEN_ID_DTYPE)
            yield batch["doc_id"], decoder.decode(ids, counts)

    return map_batches(
        encoded.select("doc_id", "ids"), decode, "doc_id long, text string"
    )


class BacktrackingEncoder:
    """Splits text into the same pieces as BPE merging by score, with ties going to the leftmost."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # BPE can only emit a piece if that piece's own text merges into a single token.
        reachable = {piece for piece in scores if len(self.merge(piece)) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._shorter = {
            piece: max(reachable.intersection(accumulate(piece[:-1])), default=piece[0])
            for piece in reachable
            if len(piece) > 1
        }

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Out-of-vocabulary characters are returned unchanged."""
        if not text:
            return []
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match: list[str | None] = [*text, None]
        for end_idx, (offset, piece) in self._automaton.iter(text):
            longest_match[end_idx - offset] = piece
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        failed = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        position, piece = 0, longest_match[0]
        while piece:
            end = position + len(piece)
            is_viable = not failed[end >> 3] >> (end & 7) & 1
            if is_viable and (not pieces or is_compatible(pieces[-1], piece)):
                pieces.append(piece)
                position, piece = end, longest_match[end]
            elif not (piece := get_prefix(piece)):
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces

    def merge(self, text: str) -> list[str]:
        """Apply naive BPE merging. This is quadratic, so use it only on one or two pieces."""
        parts = list(text)
        while len(parts) > 1:
            pair_scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(pair_scores)) == -inf:
                break
            merge_idx = pair_scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]


class PieceEncoder:
    """Encodes batches of texts, splitting them at boundaries that no piece can span."""

    def __init__(self, model: PieceModel):
        self._model = model
        vocab = list(enumerate(zip(model.pieces, model.kinds)))
        self._ids = {
            piece: token_id for token_id, (piece, kind) in vocab if kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): token_id
            for token_id, (piece, kind) in vocab
            if kind == BYTE
        }
        self._backtracker = BacktrackingEncoder(
            {piece: model.scores[token_id] for piece, token_id in self._ids.items()}
        )
        self._cache = FragmentCache(self._encode_fragments, len(model.pieces))
        # Safe splits, indexed by [byte, previous byte]. Never split before a UTF-8 continuation byte.
        self._apart = np.ones((256, 256), bool)
        self._apart[0x80:0xC0] = False
        for prev_byte, byte in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._apart[byte, prev_byte] = False

    def encode(
        self, values: list[bytes], framed: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        prefix = b" " * self._model.dummy_prefix
        texts = TextBuffer(
            [
                value and prefix + value.replace(_SPACE_MARK_BYTES, b" ")
                for value in values
            ]
        )
        byte_pairs = np.ndarray(len(texts.raw) - 1, "<u2", texts.raw, strides=(1,))
        ids, counts = self._cache.encode(
            texts, np.append(False, self._apart.take(byte_pairs))
        )
        if not framed:
            return ids, counts
        insert_positions = np.repeat(lengths_to_offsets(counts), 2)[1:-1]
        special_ids = np.tile([self._model.begin_id, self._model.end_id], len(counts))
        return np.insert(ids, insert_positions, special_ids), counts + 2

    def _encode_fragments(
        self, fragments: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        split = self._backtracker.split
        piece_to_id = self._ids
        for fragment in fragments:
            for piece in split(fragment.decode(errors="replace")):
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            ends.append(len(ids))
        return np.array(ids), np.diff(ends, prepend=0)


class PieceDecoder:
    """Decodes batches of token ids with a single vectorised byte lookup."""

    def __init__(self, model: PieceModel):
        self._model = model
        special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_text.encode()}
        self._surfaces = [
            (
                bytes([_parse_byte_piece(piece)])
                if kind == BYTE
                else special_surfaces.get(kind, piece.encode())
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._table = pa.array(self._surfaces, pa.large_binary())

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        data, byte_lengths = from_binary(self._table.take(ids), np.uint8)
        token_offsets = lengths_to_offsets(counts)
        byte_offsets = lengths_to_offsets(byte_lengths)[token_offsets]
        return [
            self._text(
                ids[start:end],
                data[byte_start:byte_end].tobytes(),
                byte_lengths[start:end],
            )
            for (start, end), (byte_start, byte_end) in zip(
                pairwise(token_offsets), pairwise(byte_offsets)
            )
        ]

    def _text(self, ids: np.ndarray, data: bytes, byte_lengths: np.ndarray) -> str:
        try:
            # A control token emits no bytes, but it terminates a UTF-8 sequence of byte pieces.
            text = data.decode() if byte_lengths[1:-1].all() else self._run_by_run(ids)
        except UnicodeDecodeError:
            text = self._run_by_run(ids)
        kinds = (self._model.kinds[token_id] for token_id in ids)
        first_kind = next((kind for kind in kinds if kind != CONTROL), None)
        return (
            text.removeprefix(" ")
            if first_kind == NORMAL and self._model.dummy_prefix
            else text
        )

    def _run_by_run(self, ids: np.ndarray) -> str:
        runs = groupby(ids.tolist(), self._model.kinds.__getitem__)
        run_bytes = (
            b"".join(self._surfaces[token_id] for token_id in run) for _, run in runs
        )
        text = "".join(data.decode(errors="surrogateescape") for data in run_bytes)
        return text.translate(_INVALID_BYTE_REPLACEMENTS)


def _parse_byte_piece(piece: str) -> int:
    """Return the integer value of a byte piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    content = Path(model_path).read_bytes()
    PieceModel.parse(content)
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> tuple[PieceEncoder, PieceDecoder]:
    model = PieceModel.parse(content)
    return PieceEncoder(model), PieceDecoder(model)
