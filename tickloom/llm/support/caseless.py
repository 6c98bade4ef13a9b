"""Fast paths for tokenizers that lowercase their input and drop whitespace between words."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.support.arrays import (
    changes,
    from_binary,
    lengths_to_offsets,
    reduce_rows,
    to_binary,
)

_OTHER, _BLANK, _LETTER, _SIGN, _DIGIT = range(5)
# Letters below this code point never compose with one another, unlike those of Hangul.
_ALPHABETS_END = 0x800
_CASE_FOLD_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")
# UTF-8 lead bytes of the combining marks, some of which compose only with lowercase letters.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")
# Shifts the last character of a word outside the byte-level alphabet.
_WORD_END_OFFSET = 0x200
_WORDS_PER_RUN = 128


class CaselessWordEncoder:
    """Encodes simple fragments by passing their words directly to the tokenizer's model.

    Normalisation and pre-tokenization cost more than encoding, so the normalised form of each
    supported character is precomputed. A simple fragment contains only those characters. A word
    is a run of letters, a run of punctuation or a single digit. Every added token must contain a
    punctuation mark, and ``model_config`` must satisfy ``has_end_of_word_suffix``.
    """

    def __init__(self, tokenizer: Tokenizer, model_config: dict):
        suffix = model_config["end_of_word_suffix"]
        vocabulary = model_config["vocab"]
        self._runs = _build_multiword_tokenizer(model_config)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[*vocabulary.values()]] = [
            token.endswith(suffix) for token in vocabulary
        ]
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cased = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(token.encode().translate(_CASE_FOLD_TABLE) for token in added_tokens),
        ]
        # Exclude these marks so that no simple fragment contains a contraction or an added token.
        punctuation = set(string.punctuation).difference("'", *added_tokens)
        letters = [
            char
            for char in map(chr, range(_ALPHABETS_END))
            if _is_letter(tokenizer, char)
        ]
        supported = {
            _BLANK: " \n",
            _LETTER: letters,
            _SIGN: punctuation,
            _DIGIT: string.digits,
        }
        self._kinds = np.full(_ALPHABETS_END + 1, _OTHER, np.uint8)
        spellings = [""] * _ALPHABETS_END
        for char_class, chars in supported.items():
            for char in chars:
                self._kinds[ord(char)] = char_class
                spellings[ord(char)] = "".join(_words(tokenizer, char))
        self._spellings = pa.array([*spellings, *map(_mark_word_end, spellings)])

    def fold(self, text: bytes) -> bytes:
        """Case-fold text so "The" and "the" are one fragment, unless its token ids could change."""
        folded = text.translate(_CASE_FOLD_TABLE)
        return text if any(map(folded.__contains__, self._cased)) else folded

    def encode(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-fragment token counts; non-simple fragments count as 0."""
        texts = [fragment.decode("utf-8", "replace") for fragment in fragments]
        lengths = np.fromiter(map(len, texts), np.int64) + 1
        code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        classes = self._kinds.take(code_points, mode="clip")
        classes[
            np.repeat(reduce_rows(np.logical_or, classes == _OTHER, lengths), lengths)
        ] = _BLANK
        in_word = classes != _BLANK
        is_word_start = in_word & (changes(classes) | (classes == _DIGIT))

        is_first_char = is_word_start[in_word]
        spelling_indices = (
            code_points[in_word] + np.roll(is_first_char, -1) * _ALPHABETS_END
        )
        spelling_bytes, sizes = from_binary(
            self._spellings.take(spelling_indices), np.uint8
        )
        run_sizes = np.add.reduceat(
            sizes, np.flatnonzero(is_first_char)[::_WORDS_PER_RUN]
        )
        runs = to_binary(spelling_bytes, run_sizes).cast(pa.string()).to_pylist()
        encodings = self._runs.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )

        bounds = np.append(0, np.flatnonzero(self._ends_word.take(ids)) + 1)
        return ids, np.diff(
            bounds[lengths_to_offsets(reduce_rows(np.add, is_word_start, lengths))]
        )


def has_end_of_word_suffix(model_config: dict) -> bool:
    """Return whether the model is plain byte-level BPE with the ``</w>`` end-of-word suffix."""
    suffix = model_config.get("end_of_word_suffix")
    alphabet = ByteLevel.alphabet()
    return (
        model_config["type"] == "BPE"
        and suffix == "</w>"
        and not (
            model_config.get("continuing_subword_prefix")
            or model_config.get("ignore_merges")
        )
        and all(
            char + end in model_config["vocab"]
            for char in alphabet
            for end in ("", suffix)
        )
        and set("".join(model_config["vocab"])) == set(alphabet)
    )


def _build_multiword_tokenizer(model_config: dict) -> Tokenizer:
    """Build an equivalent tokenizer that encodes many words per string, avoiding a call per word.

    A shifted final character replaces the end-of-word suffix, and no merge crosses that boundary.
    """
    suffix = model_config["end_of_word_suffix"]
    remapped = {
        token: (
            _mark_word_end(token.removesuffix(suffix))
            if token.endswith(suffix)
            else token
        )
        for token in model_config["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model_config["merges"]
    )
    merges = [
        (remapped[left], remapped[right])
        for left, right in pairs
        if not left.endswith(suffix)
        and remapped[left] + remapped[right] == remapped[left + right]
    ]
    vocabulary = {
        remapped[token]: token_id for token, token_id in model_config["vocab"].items()
    }
    return Tokenizer(BPE(vocabulary, merges, cache_capacity=0))


def _mark_word_end(spelling: str) -> str:
    return spelling and spelling[:-1] + chr(ord(spelling[-1]) + _WORD_END_OFFSET)


def _words(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize text into the words passed to the tokenizer's model."""
    normalised = tokenizer.normalizer.normalize_str(text)
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)]


def _is_letter(tokenizer: Tokenizer, char: str) -> bool:
    """Return whether ``char`` is a letter that continues a word and keeps its standalone form."""
    isolated = "".join(_words(tokenizer, char))
    return char.isalpha() and _words(tokenizer, f"a{char}{char}") == [
        f"a{isolated}{isolated}"
    ]
