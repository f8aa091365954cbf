"""Token ids of whole texts by a tokenizer file, at the speed of a dictionary lookup for words seen before."""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np

CACHE_ENTRIES = 400_000
LONGEST_CACHED = 80
TEXTS_AT_ONCE = 100


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without adding special tokens.

    A tokenizer that lower-cases, drops white space and splits words by a pattern gives a word the same ids
    wherever it stands. For such a file each distinct word is encoded once and remembered; any other file is used
    text by text. The ids are those of the library in either case.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.whole = Tokenizer.from_file(path)
        self.pattern = _word_pattern(spec)
        self.special = tuple(t["content"] for t in spec.get("added_tokens") or [])
        self.words: dict[str, bytes] = {}
        if self.pattern:
            self.word_model = Tokenizer(self.whole.model)
            self.byte_signs = _byte_signs()
            suffix, vocabulary = spec["model"]["end_of_word_suffix"], self.whole.get_vocab(with_added_tokens=False)
            self.closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.closes_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.pattern:
            return [self._direct(text) for text in texts]
        encoded = []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            others: set[str] = set()
            split = [self._split(text, others) for text in texts[first : first + TEXTS_AT_ONCE]]
            missing = [word for word in set().union(*split) if word not in self.words]
            self._learn([word for word in missing if word not in others])
            for run in others:
                self.words[run] = self._direct(run)
            encoded += [b"".join(map(self.words.__getitem__, words)) for words in split]
            if len(self.words) > CACHE_ENTRIES:
                self.words.clear()
            for word in missing:
                if len(word) > LONGEST_CACHED:
                    self.words.pop(word, None)
        return encoded

    def _direct(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _split(self, text: str, others: set[str]) -> list[str]:
        """The words of a text. Runs of non-space characters that need the whole tokenizer also go to ``others``.

        Latin-1 text needs no Unicode composition, and lower-cases letter by letter.
        """
        if self._is_simple(text):
            return self.pattern.findall(text.lower())
        words = []
        for run in text.replace("\n", " ").split(" "):
            if self._is_simple(run):
                words += self.pattern.findall(run.lower())
            else:
                words.append(run)
                others.add(run)
        return words

    def _is_simple(self, text: str) -> bool:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return not any(token in text for token in self.special)

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        plain = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.byte_signs) for w in words]
        encoding = self.word_model.encode_batch_fast([plain], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(encoding.ids, dtype="<u4")
        ends = (np.flatnonzero(self.closes_word[ids]) + 1) * 4
        ids, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.words[word] = ids[start:end]
            start = end


def _byte_signs() -> dict[int, str]:
    """The printable character that byte-level models have for each byte of Latin-1 text in UTF-8."""
    from tokenizers import pre_tokenizers

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    signs = {}
    for character in map(chr, range(256)):
        signs |= dict(zip(character.encode(), level.pre_tokenize_str(character)[0][0]))
    return signs


def _word_pattern(spec: dict):
    """The word pattern of a tokenizer that composes, folds white space, lower-cases and drops what is between words."""
    normalizers = (spec.get("normalizer") or {}).get("normalizers") or []
    splitters = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or []
    if [n["type"] for n in normalizers] != ["NFC", "Replace", "Lowercase"]:
        return None
    if normalizers[1] != {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}:
        return None
    if [s["type"] for s in splitters] != ["Split", "ByteLevel"] or spec["model"].get("type") != "BPE":
        return None
    if not spec["model"].get("end_of_word_suffix"):
        return None
    split, level = splitters
    if split["behavior"] != "Removed" or not split["invert"] or level["use_regex"] or level["add_prefix_space"]:
        return None
    pattern = split["pattern"]["Regex"]
    for name, members in _latin_classes().items():
        pattern = pattern.replace(name, members)
    return None if "\\p" in pattern else re.compile(pattern)


def _latin_classes() -> dict[str, str]:
    """Unicode's letters, numbers and spaces among the Latin-1 characters, as members of a pattern's class."""
    latin = [chr(code) for code in range(256)]
    of_kind = lambda kind: "".join(re.escape(c) for c in latin if unicodedata.category(c).startswith(kind))
    return {"\\p{L}": of_kind("L"), "\\p{N}": of_kind("N"), "\\s": " \\t\\n\\r\\x0b\\x0c\\x85\\xa0"}


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
