"""Pre-tokenizing whole texts the way a tokenizer file asks for.

Ordinary texts are cut by one regular expression.  Texts with characters beyond
Latin go through the tokenizer's own normalizer and pre-tokenizer, whose Unicode
tables may be newer or older than Python's.
"""

from __future__ import annotations

import json
import os

import regex
from tokenizers import Tokenizer

# The split patterns of the two kinds of tokenizer file.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEYOND_LATIN = regex.compile("[^\t-\r -˿]")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to TOKENIZER_DIR.

    It is read where the job is planned and travels with the tasks (a few MB), so
    workers need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Splitter:
    """Cuts texts into pieces that are encoded independently of each other."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.lower = self.tokenizer.normalizer is not None
        steps = json.loads(tokenizer_json)["pre_tokenizer"].get("pretokenizers", [])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL)
        self.find = regex.compile(pattern).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def plain(self, text: str) -> list[str]:
        """Pieces of a text that holds no special string."""
        if not BEYOND_LATIN.search(text):
            return self.find(text.lower() if self.lower else text)
        if self.lower:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def pieces(self, text: str | None) -> list[str]:
        """All pieces in order; special strings stand as pieces of their own."""
        if not text:
            return []
        if self.parts is None or not any(s in text for s in self.special):
            return self.plain(text)
        found = []
        for part in self.parts.split(text):
            found += [part] if part in self.special else self.plain(part)
        return found
