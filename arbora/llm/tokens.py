"""Token ids of texts, exactly as the tokenizers library gives them, but faster.

The library spends most of its time on splitting and bookkeeping. For the two
kinds of byte-pair vocabularies known here, texts of Latin characters are split by
simple patterns and merged by tiktoken, which is told the same vocabulary. All
other texts and vocabularies go through the library itself. Either way the ids
are the same.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np

# How the two kinds of vocabularies split texts: the patterns that their files state.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
END = "\0"  # stands after every word of a vocabulary with word ends
WORD_END = "</w>"

LATIN = re.compile("[\t-\r -\x84\x86-įı-ɏ]*").fullmatch  # all but İ, which becomes two characters
LATIN_LINES = re.compile("[\n -\x84\x86-\x9f\xa1-ɏ]*").fullmatch
NUMBERS = re.compile("[0-9²³¹¼-¾]")
SIGNS = re.compile("[!-/:-@[-`{-\x84\x86-\x9f¡-©«-±´¶-¸»¿×÷]+")
CONTRACTIONS = re.compile(f"{END}'{END}(re|ve|ll|[stmd])")


@cache
def byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others, in
    order, as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def _ranks(model: dict) -> dict[bytes, int] | None:
    """The vocabulary by bytes, if its ids are in the order of its merges."""
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(set(ids)) or ids[0] != len(model["vocab"]) - len(ids):
        return None
    letters, suffix = byte_of_character(), model["end_of_word_suffix"]
    ranks = {}
    for token, number in model["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        body = token[: -len(suffix)] if ends else token
        ranks[bytes(letters[c] for c in body) + END.encode() * ends] = number
    return ranks


def _marked_words(text: str) -> str:
    """``text`` in lower case with ``END`` after every part that the word pattern finds."""
    text = SIGNS.sub(rf"{END}\g<0>{END}", NUMBERS.sub(rf"{END}\g<0>{END}", text.lower()))
    for space in " \n\t\r\v\f\xa0":
        text = text.replace(space, END)
    if "'" in text:
        text = CONTRACTIONS.sub(rf"{END}'\1{END}", text)
    return text + END


class TextTokenizer:
    """Encodes texts by the tokenizer file at ``path``. Names of special tokens
    in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.id_type = np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        splitter = config["pre_tokenizer"] or {}
        self.kind = None
        if splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]:
            self.kind, pattern = "bytes", BYTE_PATTERN
        elif splitter.get("pretokenizers", [{}])[0].get("pattern") == {"Regex": WORD_PATTERN}:
            self.kind, pattern = "words", f"[^{END}]+{END}"
        plain = config["model"]["end_of_word_suffix"] == (WORD_END if self.kind == "words" else None)
        ranks = _ranks(config["model"]) if self.kind and plain else None
        if ranks:
            self.merge = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            self.kind = None

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for null."""
        text = text or ""
        if self.kind == "words" and LATIN(text):
            found = self.merge(_marked_words(text))
        elif self.kind == "bytes" and LATIN_LINES(text) and not any(s in text for s in ("  ", " \n", "\n ", "\n\n")):
            found = self.merge(text)
        else:
            found = self.library.encode(text, add_special_tokens=False).ids
        return np.array(found, self.id_type)


@cache
def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer that all tasks of a worker process share."""
    return TextTokenizer(path)
