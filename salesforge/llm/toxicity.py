"""Toxicity scores from compression distances.

Two zstandard dictionaries are made, one of toxic and one of ordinary text.
A window of one or several words that compresses shorter with the toxic dictionary than with the
ordinary one is evidence; the gains of a text's windows, against a calibrated
threshold, give its score.  As the dictionaries match parts of words, unseen
forms of a known stem count too.

Frequent words are in either class, so the toxic dictionary is made of the
words, stems and phrases that toxic texts use significantly more often.  Copies of a text would
make any of its words look frequent; the texts are therefore thinned to one of
each family of copies first.

An empty or NULL text has no windows and gets the score of a text without
evidence.  With labels of one class only, every text gets that class's share.
"""

from __future__ import annotations

import heapq
import math
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.reuse import reused

DICTIONARY_BYTES = 4096
# The higher level parses best, but takes a match for dearer than four letters
# and spells them out; the lower one uses every match it finds.
LEVEL, SHORT_LEVEL, SHORT = 19, 9, 4
# A window is compressed between two marks, and both dictionaries end with the
# mark.  Even a short word is then one match or literal among others, and the
# fixed costs of a compressed block cancel out.
MARK = bytes(range(1, 9)) + b"\x0e\x0f"
STEMS = range(5, 13)  # lengths in bytes of the beginnings taken for stems
GRID = np.arange(0.2, 0.81, 0.05)  # gains per byte of a window, tried as thresholds
PHRASE = 4  # words in the longest phrase that is learnt
LONGEST = 48  # bytes of a word that is compressed as a whole
SEPARATORS = re.compile(r"[!-/:-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u200b\u200e-\u206f\u3000-\u3004\u3008-\u3020\uff01-\uff0f\uff1a-\uff20]+")
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")  # Thai to Chinese
REMEMBERED = 250_000  # windows that a process remembers


def words_of(text: str) -> list[bytes]:
    """The text's words in lower case.  What is longer than a word, as in a
    script without spaces, is cut into windows of eight bytes or so (two Chinese
    characters) that overlap by half."""
    words = []
    for word in SEPARATORS.sub(" ", text.lower()).split():
        data = word.encode()
        if len(data) <= LONGEST and not UNSPACED.search(word):
            words.append(data)
        else:
            size = max(2, 8 * len(word) // len(data))
            words += [word[i : i + size].encode() for i in range(0, max(1, len(word) - size // 2), size // 2)]
    return words


def one_of_each_family(texts: Iterable[tuple[str, int]]) -> list[tuple[str, int]]:
    """The texts that share none of their eight smallest shingle hashes with
    an earlier one."""
    seen: set[int] = set()
    kept = []
    for text, label in texts:
        words = text.encode().split()
        shingles = {zlib.crc32(b" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4))}
        smallest = heapq.nsmallest(8, shingles)
        if seen.isdisjoint(smallest):
            kept.append((text, label))
        seen.update(smallest)
    return kept


def words_and_stems(text: str) -> set[bytes]:
    """The text's words, and the beginnings that several of them share."""
    words = set(words_of(text))
    return words.union(*((stem for stem, n in Counter(w[:size] for w in words if len(w) > size).items() if n > 1) for size in STEMS))


def toxic_words(texts: list[tuple[str, int]], significance: float = 6.0) -> list[bytes]:
    """Words and stems that a significantly larger share of the toxic than of
    the ordinary texts holds, most frequent last (a dictionary's end is the
    cheapest to refer to).  A stem can tell where each of its forms is rare."""
    toxic = sum(label for _, label in texts)
    ordinary = len(texts) - toxic
    counts = (Counter(), Counter())
    for text, label in texts:
        counts[label].update(words_and_stems(text))
    found = []
    for word, n in counts[1].items():
        share = (n + counts[0][word]) / len(texts)
        spread = math.sqrt(share * (1 - share) * (1 / toxic + 1 / ordinary)) or 1.0
        if n >= 3 and n / toxic - counts[0][word] / ordinary > significance * spread:
            found.append((n, word))
    return [word for _, word in sorted(found)]


def toxic_phrases(texts: list[tuple[str, int]], known: Iterable[bytes], significance: float = 6.0) -> list[bytes]:
    """Runs of two to four words that a significantly larger share of the toxic
    texts holds, though none of their words or shorter runs tells by itself."""
    toxic = sum(label for _, label in texts)
    ordinary = len(texts) - toxic
    split = [(words_of(text), label) for text, label in texts]
    telling = set(known)
    often = {(word,) for word, n in Counter(w for words, label in split if label for w in set(words)).items() if n >= 3 and word not in telling}
    found = []
    for size in range(2, PHRASE + 1):
        runs = [(zip(*(words[i:] for i in range(size))), label) for words, label in split]
        held = Counter(run for some, label in runs if label for run in {r for r in some if r[:-1] in often and r[1:] in often})
        held = {run: n for run, n in held.items() if n >= 3}
        others = Counter(run for some, label in runs if not label for run in held.keys() & some) if held else {}
        often = set()
        for run, n in held.items():
            share = (n + others[run]) / len(texts)
            spread = math.sqrt(share * (1 - share) * (1 / toxic + 1 / ordinary)) or 1.0
            if n / toxic - others[run] / ordinary > significance * spread:
                found.append((n, b" ".join(run)))
            else:
                often.add(run)
    return [phrase for _, phrase in sorted(found)]


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of the samples; too little text to select from is taken as it is."""
    content = b" ".join(samples)
    if len(content) > 4 * DICTIONARY_BYTES:
        windows = [content[i : i + 64] for i in range(0, len(content), 64)]
        content = zstandard.train_dictionary(DICTIONARY_BYTES, windows, level=3).as_bytes()
    return zstandard.ZstdCompressionDict(content[-DICTIONARY_BYTES:] + b" " + MARK, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    joints: frozenset[tuple[bytes, bytes]] = frozenset()  # neighbours in the toxic phrases
    weak: float = 0.5  # gains per byte that count as evidence and as strong evidence
    strong: float = 0.6
    weights: list[float] = field(default_factory=list)  # of the features, the constant last
    gains: dict[bytes, float] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._compress = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compress": None, "gains": {}}

    def _gain(self, window: bytes) -> float:
        """Bytes that the toxic dictionary saves, per byte of the window."""
        if self._compress is None:
            self._compress = [
                [
                    zstandard.ZstdCompressor(
                        level=level,
                        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                        write_content_size=False,
                        write_checksum=False,
                        write_dict_id=False,
                    ).compress
                    for content in (self.ordinary, self.toxic)
                ]
                for level in (LEVEL, SHORT_LEVEL)
            ]
        framed = MARK + b" " + window + b" " + MARK[::-1] + MARK
        ordinary, toxic = (len(compress(framed)) for compress in self._compress[len(window) <= SHORT])
        return (ordinary - toxic) / (len(window) + 2)

    def _phrases(self, words: list[bytes]) -> list[bytes]:
        """Windows of several words.  Where no toxic phrase has two neighbours,
        no match goes from one to the other and their own gains say it all."""
        windows, start = [], 0
        joined = [pair in self.joints for pair in zip(words, words[1:])] if self.joints else []
        while True in joined[start:]:
            start = joined.index(True, start)
            end = start + 1
            while end - start < PHRASE and end <= len(joined) and joined[end - 1]:
                end += 1
            windows.append(b" ".join(words[start:end]))
            start = end - 1
        return windows

    def window_gains(self, text: str) -> list[float]:
        """The gain of each word and of each phrase."""
        words = words_of(text)
        windows = words + self._phrases(words)
        if len(self.gains) > REMEMBERED:
            self.gains = {}
        for window in set(windows).difference(self.gains):
            self.gains[window] = self._gain(window)
        return list(map(self.gains.__getitem__, windows))

    def score(self, text: str) -> float:
        gains = self.window_gains(text)
        found = [g for g in gains if g >= self.weak]
        row = features(len(found), sum(g >= self.strong for g in found), len(gains))
        return 1 / (1 + math.exp(-float(np.dot(row, self.weights))))


def features(some, much, windows) -> np.ndarray:
    """Windows with a gain and with a strong one, as logarithms of their
    number, and the former's share; for one text or for arrays of them."""
    return np.stack([np.log1p(some), np.log1p(much), 100 * some / (windows + 20), np.ones(np.shape(some))], axis=-1)


def fit_weights(rows: np.ndarray, labels: np.ndarray) -> tuple[float, list[float]]:
    """Logistic regression by Newton's method, with a small penalty; the loss
    and the weights."""
    weights, penalty = np.zeros(rows.shape[1]), np.diag([0.1] * (rows.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - penalty @ weights
        weights = weights + np.linalg.solve((rows.T * (p * (1 - p))) @ rows + penalty, slope)
    loss = np.logaddexp(0, (1 - 2 * labels) * (rows @ weights)).sum() + weights @ penalty @ weights / 2
    return float(loss), weights.tolist()


def calibrate(model: ToxicityModel, texts: list[tuple[str, int]]) -> None:
    """Set the thresholds and weights that explain the labels of ``texts`` best."""
    gains = [np.array(model.window_gains(text)) for text, _ in texts]
    counts = np.array([[(g >= least).sum() for least in GRID] for g in gains], float)
    windows, labels = np.array([len(g) for g in gains], float), np.array([label for _, label in texts], float)
    tried = []
    for i in range(len(GRID)):
        for j in range(i + 1, len(GRID)):
            loss, weights = fit_weights(features(counts[:, i], counts[:, j], windows), labels)
            tried.append((loss, float(GRID[i]), float(GRID[j]), weights))
    _, model.weak, model.strong, model.weights = min(tried)


def fit(texts: Iterable[tuple[str, int]]) -> ToxicityModel:
    """Train on labelled texts (text, 1 for toxic or 0).  Two thirds make the
    dictionaries; the others, which these have not seen, set the thresholds
    and weights."""
    texts = one_of_each_family(texts)
    learn = [t for i, t in enumerate(texts) if i % 3]
    check = [t for i, t in enumerate(texts) if i % 3 == 0]
    if len({label for _, label in learn}) < 2 or len({label for _, label in check}) < 2:
        share = (sum(label for _, label in texts) + 0.5) / (len(texts) + 1)
        return ToxicityModel(b" ", b" ", weights=[0.0, 0.0, 0.0, math.log(share / (1 - share))])
    words = toxic_words(learn)
    phrases = toxic_phrases(learn, words)
    ordinary = [text.encode().lower() for text, label in learn if not label]
    joints = frozenset(pair for phrase in phrases for pair in zip(phrase.split(), phrase.split()[1:]))
    model = ToxicityModel(train_dictionary(ordinary).as_bytes(), train_dictionary(phrases + words).as_bytes(), joints)
    calibrate(model, check)
    return model


# -- Spark ----------------------------------------------------------------
def fit_on_tables(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_chars: int = 8_000) -> ToxicityModel:
    """Train on a sample of ``documents`` (doc_id, text) that ``labels``
    (doc_id, toxic) marks: at most ``max_rows`` rows, the first by a hash of
    their id, and of each at most ``max_chars`` characters.  These bounds
    hold for training only; scoring reads whole texts."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = documents.select("doc_id", F.substring("text", 1, max_chars).alias("text")).where("text is not null")
    sample = rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").limit(2 * max_rows).collect()
    return fit((r["text"], int(r["toxic"])) for r in sorted(sample, key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["text"])))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1, for whole texts.
    It replaces a column of that name."""
    documents = documents.drop("toxicity")
    names, schema = documents.columns, documents.withColumn("toxicity", F.lit(0.0)).schema
    at, name = names.index("text"), uuid.uuid4().hex

    def score(batches):
        known = reused(("toxicity", name), lambda: model)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                scores = pa.array([known.score(text or "") for text in part.column(at).to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*names, "toxicity"])

    return documents.mapInArrow(score, schema)
