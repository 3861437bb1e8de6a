"""Token ids of texts, word by word, with what was learned of each word kept.

For vocabularies that drop white space and never join what it separates: there a
text's ids are those of its words in a row.  Most words are letters and some
punctuation, which such a vocabulary lower-cases and splits; these go straight to
its merge model, and any other word through the whole tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=?@\[-`{}~]*)")
_KEPT_WORDS = 400_000


def _byte_letters() -> dict[int, str]:
    """Accented letters as byte-level vocabularies write their two bytes: printable
    bytes as the character of that number, the others counted from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    letter = {byte: chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(128, 256)}
    return {code: "".join(letter[byte] for byte in chr(code).encode()) for code in range(0xC0, 0x100)}


class WordIds:
    """Gives a text's token ids, four bytes each.

    ``vocabulary`` is the text of a ``tokenizers`` file.  The words least recently
    met are forgotten beyond a fixed number."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()
        self.recent, self.older = {}, {}
        self.parts, self.older_parts = {}, {}

    def _part(self, part: str) -> bytes:
        """Ids of lower-case letters, or of punctuation."""
        ids = self.parts.get(part) or self.older_parts.get(part)
        if ids is None:
            found = self.merges.tokenize(part if part.isascii() else part.translate(self.letters))
            ids = np.array([token.id for token in found], dtype="<u4").tobytes()
        self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            return b"".join(self._part(part) for part in (plain[1].lower(), plain[2]) if part)
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if len(self.recent) > _KEPT_WORDS:
            self.recent, self.older = {}, self.recent
        if len(self.parts) > _KEPT_WORDS:
            self.parts, self.older_parts = {}, self.parts
        words = text.replace("\n", " ").split(" ")
        recent = self.recent
        for word in set(words).difference(recent):
            ids = self.older.get(word)
            recent[word] = self._word(word) if ids is None else ids
        return b"".join(map(recent.__getitem__, words))
