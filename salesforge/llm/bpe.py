"""Byte-level BPE with a lexicon automaton, encoding and decoding.

The frequent words are those that the vocabulary itself has as one token: it
was made from the most frequent strings of a large corpus, so no pass over the
texts is needed to find them.  They are compiled into a minimal acyclic
transducer: words share their beginnings and endings, and numbers on the edges
add up to a word's place in the table of ids.  The automaton is one flat array
that executors fetch as a file and map into memory, so the workers of a machine
share it.

A word that the automaton lacks is merged exactly: in each round the pair of
lowest rank of every word is joined, for all words of a batch at once.  Both
ways give the ids that the vocabulary's own tokenizer gives.

A NULL text is encoded as an empty one; NULL ids decode to an empty text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.files import create_file, scratch_folder
from salesforge.llm.reuse import reused
from salesforge.llm.tokens import PieceEncoder

# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.iinfo("i8").max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from
    U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


# -- automaton ------------------------------------------------------------
class Automaton:
    """Maps words to their rank among the sorted words, or to -1.

    ``keys`` are the edges, (state << 8 | byte) in ascending order; ``targets``
    and ``skips`` give the next state and the words that precede those behind
    the edge; ``final`` marks states in which a word ends."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray):
        self.keys, self.targets, self.skips, self.final = keys, targets, skips, final

    @classmethod
    def compile(cls, words: list[bytes]) -> Automaton:
        """The minimal automaton of ``words``, sorted and distinct.  A branch
        is complete once a later word leaves it; it is then replaced by an
        equal one that is registered already, if there is one."""
        register: dict[tuple, int] = {}
        states: list[tuple[tuple, int]] = []  # (final, edges) and the number of words from there
        path: list[list] = [[False, []]]  # the open branch: final, edges

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                key = (final, tuple(edges))
                if key not in register:
                    register[key] = len(states)
                    states.append((key, final + sum(states[t][1] for _, t in edges)))
                last = path[-1][1]
                last[-1] = (last[-1][0], register[key])

        previous = b""
        for word in words:
            shared = len(os.path.commonprefix([previous, word]))
            close(shared)
            for byte in word[shared:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            previous = word
        close(0)
        states.append(((path[0][0], tuple(path[0][1])), len(words)))  # the start is the last state
        edges = []
        for state, ((final, out), _) in enumerate(states):
            skip = int(final)
            for byte, target in out:
                edges.append((state << 8 | byte, target, skip))
                skip += states[target][1]
        columns = np.array(edges, "i8").reshape(-1, 3).T
        return cls(*columns, np.array([key[0] for key, _ in states], "i8"))

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The rank of each word; a word is a slice of the bytes ``data``."""
        found = np.full(len(starts), -1, "i8")
        live, rank = np.arange(len(starts)), np.zeros(len(starts), "i8")
        state, at = np.full(len(starts), len(self.final) - 1, "i8"), 0
        while len(live):
            ended = lengths[live] == at
            hit = ended & (self.final[state] == 1)
            found[live[hit]] = rank[hit]
            live, rank, state = live[~ended], rank[~ended], state[~ended]
            key = state << 8 | data[starts[live] + at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key if len(self.keys) else np.zeros(len(key), bool)
            live, edge = live[known], edge[known]
            rank, state, at = rank[known] + self.skips[edge], self.targets[edge], at + 1
        return found


# -- merging --------------------------------------------------------------
class Merges:
    """The vocabulary's bytes and merges as arrays."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocabulary, characters = model["model"]["vocab"], byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters], "i8")
        of = {c: b for b, c in enumerate(characters)}
        self.tokens = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(of[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        rows = []
        for rank, (left, right) in enumerate(model["model"]["merges"]):
            rows.append((vocabulary[left] << 32 | vocabulary[right], rank, vocabulary[left + right]))
        self.pairs, self.ranks, self.joined = np.array(sorted(rows), "i8").T.copy()

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive words in ``data`` and the ids per word."""
        ids, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            pair = np.minimum(np.searchsorted(self.pairs, key := ids[:-1] << 32 | ids[1:]), len(self.pairs) - 1)
            rank = np.append(np.where((self.pairs[pair] == key) & (word[:-1] == word[1:]), self.ranks[pair], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            ended = lowest == NEVER
            done_ids.append(ids[ended])
            done_words.append(word[ended])
            join = (rank == lowest) & ~ended
            # of pairs that overlap, as in "aaa", every other one is joined, from the left
            place = np.arange(len(join))
            run = place - np.maximum.accumulate(np.where(join, -1, place))
            join &= run % 2 == 1
            ids = ids.copy()
            ids[join] = self.joined[pair[join[:-1]]]
            keep = ~np.append(False, join[:-1]) & ~ended
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate([[], *done_ids]).astype("i8"), np.concatenate([[], *done_words]).astype("i8")
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


class BpeEncoder(PieceEncoder):
    def __init__(self, merges: Merges, automaton: Automaton, automaton_ids: np.ndarray):
        super().__init__(list(merges.special))
        self.merges, self.automaton, self.automaton_ids = merges, automaton, automaton_ids

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of single words: from the automaton, else by merging."""
        if not words:
            return []
        data, lengths = np.frombuffer(b"".join(words), "u1").astype("i8"), np.array(list(map(len, words)), "i8")
        rank = self.automaton.find(data, np.cumsum(lengths) - lengths, lengths)
        unseen = rank < 0
        ids, counts = self.merges.merge(data[np.repeat(unseen, lengths)], lengths[unseen])
        merged, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        new = iter(merged[a:b] for a, b in zip([0, *ends], ends))
        single = self.automaton_ids[rank].astype("<u4").tobytes()
        return [next(new) if n else single[4 * i : 4 * i + 4] for i, n in enumerate(unseen.tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [WORDS.findall(piece) for piece in pieces]
        words = list({word for piece in split for word in piece})
        ids = dict(zip(words, self.encode_words([word.encode() for word in words])))
        return [b"".join(map(ids.__getitem__, piece)) for piece in split]

    def encode_whole(self, text: str) -> bytes:
        found, at = [], 0
        for match in self.special.finditer(text):
            found += self.encode_pieces([text[at : match.start()]])
            found.append(np.array([self.merges.special[match.group()]], "<u4").tobytes())
            at = match.end()
        return b"".join([*found, *self.encode_pieces([text[at:]])])


# -- Spark ----------------------------------------------------------------
def write_lexicon(folder: str, definition: str) -> str:
    """Compile the words that the vocabulary has as one token into an
    automaton file in ``folder``; returns its address.  Each has a name of its
    own: a session can't send two files of one name to its executors."""
    merges = Merges(definition)
    texts = {token.decode(errors="replace"): token for token in merges.tokens[: len(merges.tokens)] if token}
    words = sorted(token for text, token in texts.items() if text.encode() == token and WORDS.findall(text) == [text])
    ids, counts = merges.merge(np.frombuffer(b"".join(words), "u1"), np.array(list(map(len, words))))
    single = counts == 1
    words = [word for word, one in zip(words, single.tolist()) if one]
    ids = ids[np.repeat(single, counts)]
    automaton = Automaton.compile(words)
    parts = [automaton.keys, automaton.targets, automaton.skips, automaton.final, ids]
    out, address = create_file(folder, ".npy")
    with out:
        np.save(out, np.concatenate([np.array([len(p) for p in parts], "i8"), *parts]))
    return address


def bpe_encoder(lexicon: str, definition: str) -> BpeEncoder:
    """The encoder of this process, with the lexicon file mapped.  Later jobs
    with the same vocabulary use it too."""

    def make() -> BpeEncoder:
        flat = np.load(SparkFiles.get(lexicon), mmap_mode="r")
        keys, targets, skips, final, ids = np.split(flat[5:], np.cumsum(flat[:5])[:-1])
        return BpeEncoder(Merges(definition), Automaton(keys, targets, skips, final), ids)

    return reused(("lexicon", definition), make)


def encode_documents(documents: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id and ids, little-endian unsigned
    32-bit.  ``definition`` is the JSON text of a byte-level BPE tokenizer.
    With ``decode`` the ids' text follows, made in the same pass."""
    spark = documents.sparkSession
    address = write_lexicon(scratch_folder(spark, "lexicon"), definition)
    spark.sparkContext.addFile(address)
    lexicon = address.rpartition("/")[2]

    def encode(batches):
        encoder = bpe_encoder(lexicon, definition)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = encoder.encode(part.column(1).to_pylist())
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([decoded(encoder.merges.tokens, x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][: len(columns)])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary" + ", text string" * decode)


def decoded(tokens: list[bytes], ids: bytes | None) -> str:
    """The text of ``ids``; bytes that are no character become U+FFFD."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode(errors="replace")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded text: doc_id, ids, text."""

    def decode(batches):
        tokens = Merges(definition).tokens
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = pa.array([decoded(tokens, ids) for ids in part.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
