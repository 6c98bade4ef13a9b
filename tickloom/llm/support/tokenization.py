"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once."""

import json
import os
import string
from functools import lru_cache
from itertools import batched, chain

import numpy as np
from tokenizers import AddedToken, Tokenizer

from tickloom.llm.support.arrays import lengths_to_offsets
from tickloom.llm.support.caseless import CaselessWordEncoder, has_end_of_word_suffix
from tickloom.llm.support.fragments import FragmentCache, smallest_id_dtype
from tickloom.llm.support.texts import WHITESPACE, TextBuffer

_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalisers and pre-tokenizers known to carry no context across the split points from `_cuts`.
_LOCAL_STEPS = (*_NORMALISERS, _BYTE_LEVEL)
_WORD_SPLITTERS = ({**_BYTE_LEVEL, "use_regex": True}, _WORD_SPLIT_STEP)
# A tokenizer with exactly these steps passes lowercase words without whitespace to its model.
_CASELESS_STEPS = (*_NORMALISERS, _WORD_SPLIT_STEP, {**_BYTE_LEVEL, "use_regex": False})

_BLANK_BYTES = b" \n"
# The leading UTF-8 bytes of all Unicode whitespace characters.
_POSSIBLE_SPACE_BYTES = WHITESPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_LETTER_BYTES = string.ascii_letters.encode()
_PUNCTUATION_BYTES = b'.,:;!?"#$%&*()'
# One bit per byte class, so a single pass over the text detects all four.
_BYTE_CLASSES = (_BLANK_BYTES, _POSSIBLE_SPACE_BYTES, _LETTER_BYTES, _PUNCTUATION_BYTES)
_CLASS_BITS = bytes(
    sum((value in members) << bit for bit, members in enumerate(_BYTE_CLASSES))
    for value in range(256)
)
# The separator contains a split point, so it can never occur inside a fragment.
_SEPARATOR = "\x02 \x01"
_FRAGMENTS_PER_CALL = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> "TextEncoder":
    """Return the encoder for a JSON tokenizer definition, reusing it and its cache across tasks."""
    return TextEncoder(definition)


class TextEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split at the tokenizer's own word boundaries, and only cache misses are sent to the
    library. Tokenizers not known to split at those boundaries receive whole texts instead.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = self._tokenizer.get_vocab_size()
        self.id_type = smallest_id_dtype(vocab_size)
        self._cache = self._words = None
        if _splits_at_word_boundaries(config := json.loads(definition)):
            if _is_caseless(config):
                self._words = CaselessWordEncoder(self._tokenizer, config["model"])
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
            encode_fn = self._encode_words if self._words else self._encode_fragments
            self._cache = FragmentCache(encode_fn, vocab_size)

    def encode(self, values: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        if self._cache:
            texts = TextBuffer(
                [*map(self._words.fold, values)] if self._words else values
            )
            ids, counts = self._cache.encode(texts, _cuts(texts))
        else:
            ids, counts = self._encode_whole(values)
        return (
            np.insert(ids.astype(self.id_type), np.cumsum(counts), end_id),
            counts + 1,
        )

    def _encode_whole(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [value.decode(errors="replace") for value in values]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_fragments(
        self, fragments: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        separator = _SEPARATOR.encode()
        batches = batched(fragments, _FRAGMENTS_PER_CALL)
        ids, _ = self._encode_whole(
            [separator.join(batch) + separator for batch in batches]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_words(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self._words.encode(fragments)
        unencoded = np.flatnonzero(counts == 0)
        if len(unencoded):
            insert_offsets = lengths_to_offsets(counts)[unencoded]
            fallback_ids, counts[unencoded] = self._encode_fragments(
                [fragments[i] for i in unencoded]
            )
            ids = np.insert(
                ids, np.repeat(insert_offsets, counts[unencoded]), fallback_ids
            )
        return ids, counts


def _cuts(texts: TextBuffer) -> np.ndarray:
    """Mark splits before the space or newline preceding a word, and between a letter and punctuation."""
    bits = np.frombuffer(texts.raw.translate(_CLASS_BITS), np.uint8)
    is_split, maybe_space, is_letter, is_punct = (
        (bits & 1 << bit) > 0 for bit in range(len(_BYTE_CLASSES))
    )
    is_split[:-1] &= ~maybe_space[1:]
    is_split[1:] |= is_letter[:-1] & is_punct[1:]
    return is_split


def _splits_at_word_boundaries(definition: dict) -> bool:
    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]
    return (
        all(_matches_any_step(step, _LOCAL_STEPS + _WORD_SPLITTERS) for step in steps)
        and any(_matches_any_step(step, _WORD_SPLITTERS) for step in steps)
        and all(map(_is_split_safe, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _is_caseless(definition: dict) -> bool:
    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]
    punctuation = set(string.punctuation)
    return (
        len(steps) == len(_CASELESS_STEPS)
        and all(
            expected.items() <= step.items()
            for expected, step in zip(_CASELESS_STEPS, steps)
        )
        and all(
            punctuation & set(token["content"]) for token in definition["added_tokens"]
        )
        and has_end_of_word_suffix(definition["model"])
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def _matches_any_step(step: dict, known_steps: tuple[dict, ...]) -> bool:
    return any(expected.items() <= step.items() for expected in known_steps)


def _is_split_safe(token: dict) -> bool:
    text = TextBuffer([token["content"].encode()])
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not depends_on_context
        and not _cuts(text)[text.starts[0] + 1 : text.ends[0]].any()
    )
