"""Token ids of whole texts, encoding each distinct word of a task once.

Both supported tokenizers never join characters across certain spaces. A text is
cut there and the pieces' ids are put together again, which gives the ids of the
whole text. Most pieces of a corpus repeat, so a bounded memory of pieces saves most of
the tokenizer's work.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Pieces remembered by a worker process; twice as many at times, which then take about 170 MB.
REMEMBERED = 300_000
#: Longer pieces are encoded each time.
LONGEST = 64
#: Letters before this one are Latin, written in one way only.
LATIN_END = "\u0250"
#: Marks that may end a word; they are tokens of their own.
MARKS = ".,!?;:"

_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class _NotApart(Exception):
    """A space next to other white space, where the text must not be cut."""


class _ByteLetters(dict):
    """For each character, the letters that stand for its bytes in a byte-level vocabulary."""

    spell = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.spell.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class Encoder(dict):
    """Ids of a text with a tokenizer file of the ``tokenizers`` library, as little-endian 32-bit numbers.

    No special tokens are added. A special token's string in a text is that token, as the library has it, or ordinary
    text with ``plain_specials``. As a mapping it holds the ids of pieces seen lately, each with the space before it.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        added = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)), re.IGNORECASE) if added else None
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()
        self.space = " " if self.tokenizer.encode(" ", add_special_tokens=False).ids else ""
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if self.added and self.added.search(text):
            return self.whole(text)
        first, *pieces = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, pieces))
        except _NotApart:
            first, *pieces = _SINGLE_SPACE.split(text)
            last = pieces.pop() if pieces else ""
            return self.whole(first) + b"".join([self[p[1:]] for p in pieces]) + self.whole(last)

    def whole(self, text: str) -> bytes:
        """Ids of ``text`` from the tokenizer alone."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if self.space and (not piece or piece[0].isspace() or piece[-1].isspace()):
            raise _NotApart
        ids = self.older.get(piece)
        if ids is None:
            ids = self._new(piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
                self.marks.clear()
            self[piece] = ids
        return ids

    def _new(self, piece: str) -> bytes:
        """A plain Latin word goes to the tokenizer's model as it is, without the steps that would not change it."""
        word = piece.rstrip(MARKS)
        letters = word if self.space else word.lower()
        if not letters.isalpha() or not letters.isascii() and max(letters) >= LATIN_END or len(piece) > LONGEST:
            return self.whole(self.space + piece)
        if len(word) < len(piece):
            marks = piece[len(word) :]
            if marks not in self.marks:
                self.marks[marks] = self.whole(marks)
            return (self.get(word) or self.older.get(word) or self._new(word)) + self.marks[marks]
        return array("I", [t.id for t in self.model.tokenize((self.space + letters).translate(self.letters))]).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for ``path``."""
    return Encoder(path)


def forget_encoders() -> None:
    """Free the pieces that a worker process, which Spark uses again, still holds from an earlier step."""
    encoder.cache_clear()


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
