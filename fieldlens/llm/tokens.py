"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them.

Two ways lead to the same ids.  Byte-level BPE splits a text into pieces before
it merges bytes, and a piece never reaches over a space that follows a visible
character; so words are encoded one by one and remembered.  Huge texts are
encoded in overlapping chunks and spliced where both chunks provably agree.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

MARKS = string.punctuation.replace("'", "")  # an apostrophe may begin a piece of its own
REMEMBERED_WORDS = 400_000  # in each of two generations; older words are forgotten
LONGEST_REMEMBERED = 48


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _letters_as_vocabulary() -> dict[int, str]:
    """Byte-level vocabularies write bytes as visible characters: those that are
    visible stand for themselves, the rest follow from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    table, extra = {}, 256
    for byte in range(256):
        table[byte] = chr(byte if byte in plain else extra)
        extra += byte not in plain
    return table


class _Words(dict):
    """Ids, as little-endian 32-bit bytes, of a word with the space before it."""

    def __init__(self, encoder: TokenEncoder):
        super().__init__()
        self.encoder, self.older = encoder, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoder.after_space(word)
            if len(word) > LONGEST_REMEMBERED:
                return ids
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TokenEncoder:
    """One tokenizer file, loaded once per Python worker."""

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 1 << 10):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        if overlap >= chunk:
            raise ValueError("overlap must be smaller than chunk")
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: A boundary is settled once this much text behind it has been seen: pieces look
        #: at most two characters ahead, special strings over their own length.
        self.margin = max([2, *map(len, self.special)])
        self.chunk, self.overlap = chunk, overlap
        self.letters = _letters_as_vocabulary()
        self.words = _Words(self)
        self.marks = lru_cache(maxsize=10_000)(self.plain)

    @contextmanager
    def task(self) -> Iterator[Callable[[str | None], bytes]]:
        """``ids`` for one task.  Python workers outlive tasks, so the remembered
        words are given up at its end."""
        try:
            yield self.ids
        finally:
            self.words.clear()
            self.words.older = {}
            self.marks.cache_clear()

    def plain(self, text: str) -> bytes:
        """Ids of a text encoded in one call."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def after_space(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        if word.isalpha():  # a single piece: merge its bytes directly
            piece = (" " + word).encode().decode("latin-1").translate(self.letters)
            return array("I", [t.id for t in self.merge(piece)]).tobytes()
        stem = word.rstrip(MARKS)
        if stem.isalpha():  # a word and marks: two pieces
            return self.words[stem] + self.marks(word[len(stem):])
        return self.plain(" " + word)

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit numbers; null counts as empty."""
        if not text:
            return b""
        if len(text) > self.chunk:
            return self.spliced(text)
        if "  " in text or any(s in text for s in self.special):
            return self.plain(text)
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join(map(self.words.__getitem__, rest))

    # ------------------------------------------------------------ huge texts

    def _pieces(self, text: str, start: int, end: int) -> tuple[list[int], list[int], list[int]]:
        """Encode ``text[start:end]``: its ids, and where each piece begins, in
        the text and among the ids."""
        code = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        places, at, last = [], [], None
        for k, (word, (left, _)) in enumerate(zip(code.word_ids, code.offsets, strict=True)):
            if word is None or word != last:
                places.append(start + left)
                at.append(k)
            last = word
        return code.ids, places, at

    def spliced(self, text: str) -> bytes:
        """Ids of a huge text from overlapping chunks.

        Where a piece begins depends only on where the piece before it ended.
        So once two chunks have a piece boundary in common, and the first
        chunk has seen enough text behind it to be sure of it, the second
        chunk's ids are right from there on.  Without such a boundary the
        overlap doubles, up to the rest of the text.
        """
        out, begin, end = array("I"), 0, min(self.chunk, len(text))
        ids, places, at = self._pieces(text, 0, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(begin, end - overlap)
                stop = min(start + self.chunk + overlap, len(text))
                following = self._pieces(text, start, stop)
                # The first place of a chunk is where it was cut, not a boundary it found.
                found = dict(zip(following[1][1:], following[2][1:], strict=True))
                common = next((k for k in range(len(places) - 1, 0, -1)
                               if places[k] + self.margin <= end and places[k] in found), None)
                if common is not None:
                    out.extend(ids[:at[common]])
                    skip = found[places[common]]
                    keep = [k for k, a in enumerate(following[2]) if a >= skip]
                    begin, end = places[common], stop
                    ids = following[0][skip:]
                    places = [following[1][k] for k in keep]
                    at = [following[2][k] - skip for k in keep]
                    break
                if start == begin:  # the overlap holds all that is not settled: take more text
                    end = min(end + 2 * self.chunk, len(text))
                    ids, places, at = self._pieces(text, begin, end)
                    break
                overlap *= 2
        out.extend(ids)
        return out.tobytes()


@lru_cache(maxsize=4)
def encoder(path: str) -> TokenEncoder:
    return TokenEncoder(path)
