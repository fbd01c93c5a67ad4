"""Encoding many texts with a ``tokenizers`` tokenizer, each word once.

Subword tokenizers split a text at white space before they merge anything, so
a text's ids are those of its space-separated pieces in a row.  Corpora repeat
their words, and encoding each distinct piece once is several times faster
than encoding every text, with the same ids.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

import numpy as np

from salesforge.llm.reuse import reused

# A text may be cut before a space that one of these characters follows.  They
# are plainly not white space or marks for any tokenizer; other texts simply
# give longer pieces.
PLAIN = "[!-~¡-ɏͰ-ϿЀ-ҁ一-鿿]"
REMEMBERED = 300_000  # pieces in each of the two memories of a process, some 40 MB
LONG = 200  # longer pieces are encoded each time
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")  # an apostrophe may belong to a word


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the environment
    variable TOKENIZER_DIR).  It is read where the job starts and travels
    with the tasks, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, piece by piece.

    ``special`` matches the strings of added tokens, which cut a text before
    anything else looks at it; texts that hold one are encoded whole."""

    cut = re.compile(f" (?={PLAIN})")
    uncuttable = re.compile(f" (?!{PLAIN})")

    def __init__(self, special: list[str]):
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def encode_later(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that a space precedes."""
        return self.encode_pieces([" " + piece for piece in pieces])

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode_whole(self, text: str) -> bytes:
        raise NotImplementedError

    def head(self, piece: str) -> int:
        """Where a piece may be cut in two, or 0: tokenizers part letters from
        marks that follow, and a line from the next.  Only a small "İ" ends in
        a mark itself, which joins those that follow."""
        line = piece.rfind("\n")
        if 0 < line < len(piece) - 1 and piece[line - 1] in MARKS and piece[line + 1].isalpha():
            return line
        end = len(piece.rstrip(MARKS))
        return end if end < len(piece) and piece[:end].isalpha() and piece[end - 1] != "İ" else 0

    def learn(self, pieces: set[str], long: dict[str, bytes]) -> None:
        """Make the ids of ``pieces`` known, those of long ones in ``long``."""
        new = pieces.difference(self.known)
        unseen = new.difference(self.earlier)
        for piece in new.difference(unseen):
            self.known[piece] = self.earlier[piece]
        heads = {piece: at for piece in unseen if len(piece) <= LONG and (at := self.head(piece))}
        if heads:
            self.learn({piece[:at] for piece, at in heads.items()}, long)
            tails = list({piece[at:] for piece, at in heads.items()}.difference(self.tails))
            if len(self.tails) > REMEMBERED:
                self.tails, tails = {}, list({piece[at:] for piece, at in heads.items()})
            self.tails.update(zip(tails, self.encode_pieces(tails)))
            for piece, at in heads.items():
                self.known[piece] = self.known[piece[:at]] + self.tails[piece[at:]]
        whole = list(unseen.difference(heads))
        for piece, ids in zip(whole, self.encode_later(whole)):
            (self.known if len(piece) <= LONG else long)[piece] = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without those that a template would add."""
        pieces: list[list[str] | None] = []
        for text in texts:
            if self.special.search(text):
                pieces.append(None)
            else:
                pieces.append(self.cut.split(text) if self.uncuttable.search(text) else text.split(" "))
        if len(self.known) > REMEMBERED:
            # Pieces that no text has used since the last change are forgotten.
            self.earlier, self.known = self.known, {}
        long: dict[str, bytes] = {}
        self.learn(set(chain.from_iterable(p[1:] for p in pieces if p)), long)
        lookup = (lambda p: long[p] if len(p) > LONG else self.known[p]) if long else self.known.__getitem__
        starts = iter(self.encode_pieces([p[0] for p in pieces if p]))
        return [
            self.encode_whole(text) if p is None else next(starts) + b"".join(map(lookup, p[1:]))
            for text, p in zip(texts, pieces)
        ]


class Known(dict):
    """The ids of pieces; ``make`` gives those of a piece that is missing."""

    make = None

    def __missing__(self, piece: str) -> bytes:
        return self.make(piece)


class WordEncoder(PieceEncoder):
    """Encodes with the ``tokenizers`` library.  ``definition`` is the text of
    a tokenizer's JSON file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        # An added token separates pieces that are encoded in one call.
        self.mark_id, self.mark = next((i, t.content) for i, t in special.items())
        super().__init__([t.content for t in special.values()])
        self.known = Known()
        # What the model is given for a word of ASCII letters after a space.
        shown = " Qzx" if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(" Qzx")
        parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(shown)]
        self.lowers = parts[-1].endswith("qzx")
        self.prefix = parts[0][:-3] if len(parts) == 1 and parts[0].lower().endswith("qzx") else None
        # What it is given for each Latin letter in such a word.
        self.letters: dict[int, str] = {}
        if self.prefix is not None:
            for letter in filter(str.isalpha, map(chr, range(0x41, 0x180))):
                word = f" Q{letter}x"
                shown = word if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(word)
                parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(shown)]
                if len(parts) == 1:
                    self.letters[ord(letter)] = parts[0][len(self.prefix) + 1 : -1]
            self.latin = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch

    def later_piece(self, piece: str) -> bytes:
        """The ids of one piece that a space precedes, made known.  Words of
        Latin letters go straight to the model."""
        ids = self.earlier.get(piece)
        if ids is None:
            at = 0 if piece.isalpha() or len(piece) > LONG else self.head(piece)
            if at:
                head, tail = piece[:at], piece[at:]
                if tail not in self.tails:
                    if len(self.tails) > REMEMBERED:
                        self.tails = {}
                    self.tails[tail] = self.encode_whole(tail)
                ids = (self.known.get(head) or self.later_piece(head)) + self.tails[tail]
            elif piece.isascii() and piece.isalpha() or self.latin(piece):
                shown = piece if piece.isascii() and not self.lowers else piece.translate(self.letters)
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(self.prefix + shown)]).tobytes()
            else:
                ids = self.encode_whole(" " + piece)
        if len(piece) <= LONG:
            self.known[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.prefix is None:
            return super().encode(texts)
        if len(self.known) > REMEMBERED:
            self.earlier, self.known = self.known, Known()
        self.known.make, found = self.later_piece, []
        for text in texts:
            if self.special.search(text):
                found.append(self.encode_whole(text))
            else:
                pieces = self.cut.split(text) if self.uncuttable.search(text) else text.split(" ")
                start = self.encode_whole(pieces.pop(0))
                found.append(start + b"".join(map(self.known.__getitem__, pieces)))
        self.known.make = None  # else the encoder would hold itself, and its memory
        return found

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_pieces(self, pieces: list[str], together: int = 64) -> list[bytes]:
        found = []
        for at in range(0, len(pieces), 64 * together):
            block = pieces[at : at + 64 * together]
            joined = [self.mark.join(block[i : i + together]) for i in range(0, len(block), together)]
            for encoding in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
                ids = np.array(encoding.ids, "<u4")
                data, start = ids.tobytes(), 0
                for end in np.flatnonzero(ids == self.mark_id).tolist():
                    found.append(data[4 * start : 4 * end])
                    start = end + 1
                found.append(data[4 * start :])
        return found


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, kept from task to task with its words."""
    return reused(("words", definition), lambda: WordEncoder(definition))
