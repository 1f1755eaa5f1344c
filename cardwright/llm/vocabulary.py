"""A byte-pair encoding (BPE) vocabulary loaded from a ``tokenizers`` JSON file.

Splits text into words and words into pre-tokens. The BPE merges are applied in ``token_counts`` and
``transducer``.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cardwright.errors import ConfigurationError

DEFAULT_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<i4")
# Limits for the per-task token id cache: maximum number of words, and maximum characters per word.
MEMO_WORDS = 500_000
MEMO_WORD_LENGTH = 64

# The two supported public pre-tokenizer patterns: the first drops whitespace and the second preserves it.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Matches a word and its leading whitespace. A word ends only where ASCII whitespace follows non-whitespace.
_SPACED_WORD = re.compile(r"\s*+\S++(?:[^\S \t-\r]\s*+\S*+)*+|\s+")
# These characters are already NFC-normalized, lowercase within this set, and are stable across Unicode versions.
_LATIN = [
    chr(code) for code in (*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA1, 0x180))
]
# Maximum number of characters in a contraction or a decomposed Hangul syllable.
_CUT_CONTEXT = 3
_CUT_TRIES = 1024

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_LETTER = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_LETTERS_TO_BYTES = str.maketrans(BYTE_OF_LETTER)


class Vocabulary:
    """The tokens and ranked merges of a byte-level BPE tokenizer, with an optional end-of-word suffix.

    ``path`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` and is read only on the driver. Raises
    ``ConfigurationError`` if the file uses options that would make the token ids differ from the library's.
    """

    def __init__(self, path: str | Path | None = None):
        config_json = Path(path or _default_path()).read_text(encoding="utf-8")
        config = json.loads(config_json)
        pattern, self._lowers = _parse_text_rules(config)
        model = config["model"]
        tokenizer = Tokenizer.from_str(config_json)
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"] | self.specials
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )

        self.tokens = {token_id: token for token, token_id in ids.items()}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.has_decoder = config["decoder"] is not None
        # One row of (left, right, merged) ids per merge, lowest rank first.
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], ID_TYPE
        ).reshape(-1, 3)
        _validate_merge_order(self.merges, max(self.tokens) + 1)

        # Token ids for non-final and final symbols of a pre-token. Symbols are the 256 bytes, then the special tokens.
        byte_chars = sorted(BYTE_OF_LETTER, key=BYTE_OF_LETTER.get)
        self.inner_ids = [*(ids[char] for char in byte_chars), *self.specials.values()]
        self.last_ids = [
            *(ids[char + self.word_end] for char in byte_chars),
            *self.specials.values(),
        ]

        self._special_symbols = {
            token: chr(256 + index) for index, token in enumerate(self.specials)
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._special_starts = tuple(
            {token[:n] for token in self.specials for n in range(1, len(token) + 1)}
        )
        self._unusual = re.compile(
            f"[^{_latin_char_class(lambda character: character not in self._special_starts)}]"
        )
        latin_pattern = pattern.replace(
            r"\p{L}", _latin_char_class(str.isalpha)
        ).replace(r"\p{N}", _latin_char_class(str.isnumeric))
        self._pattern = re.compile(latin_pattern, re.ASCII)
        self._keeps_spaces = pattern == SPACED_PATTERN
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def words(self, text: str) -> list[str]:
        """Split text into words that encode independently, without breaking a pre-token or Unicode composition."""
        return (
            _SPACED_WORD.findall(text)
            if self._keeps_spaces
            else text.replace("\n", " ").split(" ")
        )

    def pre_tokens(self, word: str) -> list[str]:
        """Split a word into pre-tokens, with one character per symbol. Merges never cross pre-token boundaries."""
        if self._unusual.search(word):
            return list(self._split_by_library(word))
        pieces = self._pattern.findall(word.lower() if self._lowers else word)
        return (
            pieces
            if word.isascii()
            else [piece.encode().decode("latin-1") for piece in pieces]
        )

    def cut_word(self, word: str) -> tuple[str, str, bool]:
        """Split a partial word at the last position where subsequent text can't change the prefix's symbols.

        Returns the prefix, the remainder, and whether a pre-token spans the split. The prefix is empty if every
        position tried is next to a combining mark, an apostrophe or whitespace, or may touch a special token.
        """
        for pos in range(len(word) - 1, _CUT_CONTEXT - 1, -1)[:_CUT_TRIES]:
            context = word[pos - _CUT_CONTEXT : pos + 1]
            is_plain = (
                all(
                    unicodedata.category(character)[0] in "LNPS"
                    for character in context
                )
                and "'" not in context
            )
            near_special = any(
                word.endswith(self._special_starts, 0, end) for end in (pos, pos + 1)
            )
            if (
                is_plain
                and not near_special
                and unicodedata.is_normalized("NFC", context)
            ):
                n_left, n_right, n_combined = (
                    len(self.pre_tokens(piece))
                    for piece in (context[-2], context[-1], context[-2:])
                )
                return word[:pos], word[pos:], n_combined < n_left + n_right
        return "", word, False

    def symbols(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Convert pre-tokens to a ragged array: the flattened symbol ids and the length of each pre-token."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = np.array(self.inner_ids, ID_TYPE)[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = np.array(self.last_ids, ID_TYPE)[
            code_points[last_indices]
        ]
        return symbols, lengths

    def _split_by_library(self, word: str) -> Iterator[str]:
        """Split with the library's normalizer and pre-tokenizer: slower, but their Unicode tables are authoritative."""
        for part in self._special.split(word):
            if part in self._special_symbols:
                yield self._special_symbols[part]
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                    yield pre_token.translate(_LETTERS_TO_BYTES)


def cache_word_ids(cache: dict[str, bytes], word: str, ids: bytes) -> bytes:
    """Cache and return a word's packed token ids. A full cache is cleared, as frequent words are soon cached again."""
    if len(cache) >= MEMO_WORDS:
        cache.clear()
    if len(word) <= MEMO_WORD_LENGTH:
        cache[word] = ids
    return ids


def _latin_char_class(predicate: Callable[[str], bool]) -> str:
    """Return the Latin characters that satisfy ``predicate``, escaped for use in a regex character class."""
    return re.escape("".join(filter(predicate, _LATIN)))


def _default_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_FILE}."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _parse_text_rules(config: dict) -> tuple[str, bool]:
    """Validate a tokenizer config and return its split pattern and whether it lowercases text."""
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, byte_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    drops_whitespace = split_steps == [
        {
            "type": "Split",
            "pattern": {"Regex": SPACELESS_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[_SQUEEZE_SPACES] * drops_whitespace,
    ]
    unsupported_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(normalizer),
    ]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(step in supported_normalizers for step in normalizer_steps)
        and (byte_step.get("type"), byte_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (not split_steps if byte_step.get("use_regex", True) else drops_whitespace)
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )
    if not is_supported:
        raise ConfigurationError("Only plain byte-level BPE tokenizers are supported.")
    return SPACELESS_PATTERN if drops_whitespace else SPACED_PATTERN, {
        "type": "Lowercase"
    } in normalizer_steps


def _validate_merge_order(merges: np.ndarray, n_ids: int) -> None:
    """Check that each merged token is produced exactly once, before any merge uses it. Both encoders rely on this."""
    ranks = np.arange(len(merges))
    rank_by_token = np.full(n_ids, -1)
    rank_by_token[merges[:, 2]] = ranks
    if (rank_by_token[merges[:, 2]] != ranks).any() or (
        rank_by_token[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ConfigurationError(
            "The merge list makes a token twice, or uses one before making it."
        )
