"""Token ids of texts by their parts, each distinct part encoded once.

A tokenizer that ignores case and cuts texts into runs of letters, single digits and runs of signs gives a text the ids
of its parts. Lower-case parts go straight to the tokenizer's model, which takes far less time than to normalise and cut
every word, and there are fewer of them than words. Texts with other characters than LETTERS, digits and SIGNS are cut at
white space, and their words go through the whole tokenizer; so do all texts of tokenizers that work differently.
"""

from __future__ import annotations

import json
import re

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Letters that are one code point in normalised text, in lower case too.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII signs, dashes, quotes and dots.
SIGNS = r"!-/:-@\[-`{-~‐-‧"
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_CUTTING = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PLAIN = re.compile(rf"[{LETTERS}0-9{SIGNS} \t-\r]*").fullmatch
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[{SIGNS}]+").findall


def _cuts_parts(tokenizer: dict) -> bool:
    """Whether a tokenizer gives a text the ids of its lower-case parts."""
    cutting = (tokenizer.get("pre_tokenizer") or {}).get("pretokenizers") or []
    return (
        (tokenizer.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and len(cutting) == 2
        and cutting[0] == _CUTTING
        and (cutting[1]["type"], cutting[1].get("add_prefix_space"), cutting[1].get("use_regex")) == ("ByteLevel", False, False)
        and not tokenizer["model"].get("dropout")
        and not any(x["normalized"] for x in tokenizer["added_tokens"])
    )


class PartEncoder:
    """Cuts texts into parts (str) or words (bytes) and gives the ids of each. tokenizer: its JSON."""

    def __init__(self, tokenizer: str):
        settings = json.loads(tokenizer)
        self.whole = Tokenizer.from_str(tokenizer)
        self.by_parts = _cuts_parts(settings)
        self.special = [x["content"] for x in settings["added_tokens"]]
        letters = [chr(c) for c in (*range(0xC0, 0x100), *range(0x2010, 0x2028))]
        self.as_bytes = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in letters}

    def cut(self, text: bytes) -> list[str] | list[bytes]:
        if self.by_parts:
            characters = text.decode()
            if _PLAIN(characters) and not any(x in characters for x in self.special):
                return _PARTS(characters.lower())
        return text.split()

    def ids(self, pieces: list[str | bytes]) -> list[list[int]]:
        """The ids of each piece, without special tokens around it."""
        tokenize, as_bytes = self.whole.model.tokenize, self.as_bytes
        words = [piece.decode() for piece in pieces if isinstance(piece, bytes)]
        if words:
            of_words = iter(self.whole.encode_batch_fast(words, add_special_tokens=False))
            return [next(of_words).ids if isinstance(piece, bytes) else self.ids([piece])[0] for piece in pieces]
        return [[token.id for token in tokenize(piece if piece.isascii() else piece.translate(as_bytes))] for piece in pieces]
