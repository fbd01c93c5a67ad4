"""The corpus operators against brute force, on small invented texts.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesforge.llm import bpe, fingerprints, packing, pii, similar, substrings, token_files, topk, toxicity, warc
from salesforge.llm.files import open_file
from salesforge.llm.tokens import WordEncoder, tokenizer_json

WORDS = "the of and a to in red blue green stone river cloud seven light under over very old new house".split()


def prose(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randint(0, 30)) for _ in range(count))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, one very long text and odd ones."""
    base, passage = prose(1, 300), prose(2, 70)
    rows = [(1, base), (2, base), (3, base.replace("red", "pink", 2)), (4, prose(3, 90) + " " + passage + "\n" + prose(4, 20))]
    rows += [(5, passage.upper()), (6, prose(5, 50) + "\t" + passage), (7, None), (8, ""), (9, "  \n "), (10, "one"), (11, "one")]
    rows += [(12, prose(6, 20_000)), (13, "ключ 中文 é 🙂 <|endoftext|> x"), (14, "a" * 5_000), (15, "aaa " * 500), (None, base)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 1.0) for i, text in odd_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, passages string, toxicity double").repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_archives_round_trip_and_refer_to_the_largest_equal_page(spark):
    rows = [(1, "http://a/ b\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "x" * 300_000), (5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)
    }
    assert found[4]["payload"] == b"x" * 300_000 and found[1]["payload_bytes"] == len("<p>é</p>".encode())
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_zip_directories_locate_members_and_single_records():
    class Memory(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    records = [warc.record_bytes(i, None, bytes([i]) * i, warc.sha1_base32(bytes([i]) * i), None, "2020-01-01T00:00:00Z") for i in range(9)]
    file = Memory()
    warc.write_archive(file, records)
    index = warc.read_index(file, warc.find_members(file))
    assert list(warc.read_records(file, [index[7], index[2]])) == [records[7], records[2]]


def test_personal_data_is_confirmed_and_masked(spark):
    texts = [
        "write to jo.doe@mail.example.com, or 10.0.0.1 not 10.0.0.256",
        "card 4111 1111 1111 1111 but 4111 1111 1111 1112",
        "🙂 +1 (555) 010-9999 and GB82 WEST 1234 5698 7654 32",
        "ssn 078-05-1120", "order 078-05-1120", None, "", "a" * 50_000 + "@",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r["text"] for r in pii.mask_personal_data(frame).orderBy("doc_id").collect()]
    assert masked[:5] == [
        "write to [email], or [ip] not 10.0.0.256", "card [card] but 4111 1111 1111 1112", "🙂 [phone] and [iban]", "ssn [id_number]", "order 078-05-1120"
    ]
    assert masked[5:] == texts[5:]


@pytest.mark.parametrize("seed", range(5))
def test_packing_places_every_piece_once(seed):
    chosen = random.Random(seed)
    histogram = {chosen.randint(1, 64): chosen.randint(1, 200) for _ in range(20)}
    places, used = packing.plan_places(histogram, 64), {}
    for length, count in histogram.items():
        rows = places[places[:, 0] == length]
        for rank in range(count):
            _, first, each, sequence, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1].tolist()
            at = offset + (rank - first) % each * length
            used.setdefault(sequence + (rank - first) // each, []).extend(range(at, at + length))
    assert all(sorted(taken) == list(range(len(taken))) and len(taken) <= 64 for taken in used.values())


def test_packed_ids_are_the_documents_ids(documents):
    definition = tokenizer_json("word_bpe_49k.json")
    pieces = packing.pack(documents, definition, end_id=2, size=128).toPandas().sort_values("start")
    texts = dict(odd_texts())
    for doc_id, own in pieces[pieces.doc_id.notna()].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == WordEncoder(definition).tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]


def test_token_files_read_single_documents(documents, no_documents):
    definition = tokenizer_json("byte_bpe_50k.json")
    files = token_files.write_token_files(documents, definition, end_id=0)
    everything = token_files.read_token_files(files).orderBy(F.asc_nulls_first("doc_id")).collect()
    assert [r["start"] for r in everything] == np.cumsum([0] + [r["n_tokens"] for r in everything])[:-1].tolist()
    (one,) = token_files.read_token_files(files, [6]).collect()
    assert one == next(r for r in everything if r["doc_id"] == 6)
    with open_file(files.orderBy("part").first()["path"]) as file:
        assert token_files.TokenFile(file).reader.opened == 1
    assert token_files.read_token_files(token_files.write_token_files(no_documents, definition, 0)).count() == 0


def test_bpe_matches_the_tokenizers_library(documents):
    definition = tokenizer_json("byte_bpe_50k.json")
    library = WordEncoder(definition).tokenizer
    for row in bpe.decode_documents(bpe.encode_documents(documents, definition), definition).collect():
        text = dict(odd_texts())[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_distinct_piece_is_encoded_once_with_the_library_ids(name, monkeypatch):
    encoder, looked_up = WordEncoder(tokenizer_json(name)), []
    later_piece = encoder.later_piece
    monkeypatch.setattr(encoder, "later_piece", lambda piece: looked_up.append(piece) or later_piece(piece))
    letters = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
    rng = random.Random(5)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ".", ",\nUnd", "é!"]) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)] + ["", " ", "  x", "x" * 300 + " " + "y" * 300]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(looked_up) == len(set(looked_up))


def test_each_job_sends_a_lexicon_of_another_name(spark, documents):
    definition, earlier = tokenizer_json("byte_bpe_50k.json"), set(spark.sparkContext.listFiles)
    for _ in range(2):
        bpe.encode_documents(documents, definition)
    sent = set(spark.sparkContext.listFiles) - earlier
    assert len({address.rpartition("/")[2] for address in sent}) == 2


def test_repeated_passages_are_cut_from_later_documents(documents, no_documents):
    rows = odd_texts()
    first: dict[tuple, int] = {}
    for i, text in sorted(r for r in rows if r[0] is not None):
        words = (text or "").encode().split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for row in substrings.remove_repeats(documents).collect():
        text = next(t for i, t in rows if i == row["doc_id"])
        words = (text or "").encode().split()
        gone = {j for k in range(len(words) - 12) if row["doc_id"] and first[tuple(words[k : k + 13])] < row["doc_id"] for j in range(k, k + 13)}
        assert (row["text"] or "").encode().split() == [w for j, w in enumerate(words) if j not in gone]
        assert gone or row["text"] == text
    assert substrings.remove_repeats(no_documents).count() == 0


def test_similar_groups_match_all_pairs(spark, no_documents):
    chosen, rows = random.Random(3), [(i, t) for i, t in odd_texts() if i is not None]
    for family in range(6):
        words = prose(family + 50, 120).split()
        for copy in range(25):
            edited = [w if chosen.random() > 0.004 * copy else "new" + str(chosen.random()) for w in words]
            rows.append((100 * family + copy + 100, " ".join(edited)))

    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar.similar_groups(frame, words=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert similar.similar_groups(no_documents).count() == 0


def test_top_k_is_exact_and_prunes(spark):
    random_rows = np.random.default_rng(1).normal(size=(300, 8)).astype("f4").tolist()
    rows = [*enumerate(random_rows), (300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, random_rows[5]), (304, [])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", 5).collect()
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in [*rows[:300], rows[303]]}
    expected = [
        (q, rank + 1, i, -score)
        for q in range(0, 300, 50)
        for rank, (score, i) in enumerate(sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5])
    ]
    assert sorted(map(tuple, found)) == expected
    # one tight cluster far from a query is left out by its bounds
    near, far = np.random.default_rng(2).normal(size=(50, 4)) + 100, np.random.default_rng(3).normal(size=(5_000, 4)) - 100
    table = topk.PivotTable(np.arange(5_050), np.concatenate([near, far]), near[:1])
    table.search(-1, near[0], 3)
    assert table.evaluated < 1_000


def test_top_k_compares_many_queries_at_once():
    made = np.random.default_rng(4)
    vectors = made.integers(-3, 4, (3_000, 4)).astype(float)  # many ties and copies
    ids = made.permutation(3_000)
    table = topk.PivotTable(ids, vectors, topk.choose_pivots(vectors[:100], 5))
    scores, found = table.search(ids[:40], vectors[:40], 5)
    for row in range(40):
        best = sorted((-score, i) for score, i in zip(vectors @ vectors[row], ids.tolist()) if i != ids[row])[:5]
        assert list(zip(-scores[row], found[row])) == best
    assert topk.PivotTable(ids[:3], vectors[:3], vectors[:1]).search(ids[:1], vectors[:1], 5)[0].tolist()[0][2:] == [-np.inf] * 3


def test_wavelet_matrix_counts_before_every_position():
    symbols = np.random.default_rng(6).integers(0, 7, 2 * substrings.TOGETHER + 100)
    matrix, places = substrings.WaveletMatrix(symbols, 3), np.arange(len(symbols))
    for symbol in range(7):
        before = np.cumsum(symbols == symbol) - (symbols == symbol)
        assert (matrix.count(np.full(len(symbols), symbol), places) == before).all()


def test_search_for_passages_needs_little_memory_at_a_time():
    made = np.random.default_rng(8)
    segments = made.integers(0, 1 << 62, (20_000, 50))
    segments[10_000:, :25] = segments[:10_000, :25]  # each later segment begins like an earlier one
    rows = pa.RecordBatch.from_pydict(
        {"route": np.tile(np.arange(10_000), 2), "words": [s.tobytes() for s in segments], "doc_id": np.arange(20_000)}
    )
    rows = rows.sort_by("route")
    tracemalloc.start()
    first = {}
    for batch in substrings.search_shards([rows], 20):
        first |= dict(zip(*(c.to_pylist() for c in batch.columns)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for row in range(0, 20_000, 999):
        holders = np.frombuffer(first[substrings.xxhash.xxh3_128_digest(segments[row].tobytes())], "i8")
        assert holders.tolist() == [row % 10_000] * 6 + [row] * 25
    assert peak < 60e6


def test_toxicity_finds_held_out_insults():
    chosen = random.Random(5)

    def text(label: int) -> tuple[str, int]:
        words = [chosen.choice(WORDS) + chosen.choice("abcdefgh") for _ in range(chosen.randint(20, 120))]
        for _ in range(4 * label):
            words[chosen.randrange(len(words))] = chosen.choice(["nincompoop", "blockhead", "dunce", "twit"])
        return " ".join(words), label

    model = toxicity.fit([text(int(i % 8 == 0)) for i in range(800)])
    scores = [(model.score(t), label) for t, label in (text(i % 2) for i in range(200))]
    assert np.mean([(score >= 0.3) == label for score, label in scores]) > 0.95
    assert 0 <= model.score("") < 0.3
    assert toxicity.fit([("a b", 0)] * 5).score("x") < 0.5


def test_rare_toxic_words_count_though_their_stem_is_ordinary():
    # Made-up words: a twentieth of the texts is toxic, and ordinary texts hold the stem more often.
    toxic = [("quorblemak quorblevin " + prose(i, 40), 1) for i in range(20)]
    ordinary = [(("quorbleton " if i % 8 == 0 else "") + prose(i, 40), 0) for i in range(100, 500)]
    assert {b"quorblemak", b"quorblevin"} <= set(toxicity.toxic_words(toxic + ordinary))


@pytest.mark.parametrize("abuse", [["scum", "twit"], ["crawl back under your stone"]])
def test_short_insults_and_abuse_in_ordinary_words_count(abuse):
    # Made-up texts: ordinary ones hold the words of the longer phrase too, in any order.
    chosen, plain = random.Random(7), "crawl back under your stone river cloud light over house".split()

    def text(label: int) -> str:
        words = [chosen.choice(plain) if chosen.random() < 0.3 else chosen.choice(WORDS) + chosen.choice("abcdefgh") for _ in range(60)]
        return " ".join(words[:30] + [chosen.choice(abuse)] * label + words[30:])

    model = toxicity.fit([(text(int(i % 8 == 0)), int(i % 8 == 0)) for i in range(800)])
    assert np.mean([(model.score(text(i % 2)) >= 0.3) == i % 2 for i in range(200)]) > 0.95


@pytest.mark.parametrize("joint, insults", [("\u00a0", ["nincompoop", "dunce"]), ("...", ["nincompoop", "dunce"]), ("", ["笨蛋", "混账"])])
def test_texts_without_spaces_are_read_whole(joint, insults):
    # Made-up texts; the last kind is a row of random Chinese characters.
    chosen = random.Random(9)

    def text(label: int) -> str:
        words = [chosen.choice(WORDS) + chosen.choice("abcdefgh") if joint else chr(chosen.randint(0x4E00, 0x4F00)) for _ in range(120)]
        for _ in range(4 * label):
            words[chosen.randrange(len(words))] = chosen.choice(insults)
        return joint.join(words)

    model = toxicity.fit([(text(int(i % 8 == 0)), int(i % 8 == 0)) for i in range(800)])
    assert np.mean([(model.score(text(i % 2)) >= 0.3) == i % 2 for i in range(200)]) > 0.95


def test_toxicity_learns_from_all_ordinary_texts(monkeypatch):
    sizes, train = [], toxicity.train_dictionary
    monkeypatch.setattr(toxicity, "train_dictionary", lambda samples: sizes.append(len(samples)) or train(samples))
    toxicity.fit([(prose(i, 12) + " dunce" * (i % 10 == 0), int(i % 10 == 0)) for i in range(4_000)])
    assert sizes[0] > 2_000


def test_fingerprints_estimate_and_merge(spark):
    a, b = prose(1, 2_000), prose(2, 2_000)
    frame = spark.createDataFrame([(a, a + " " + b, "", None)], "a string, ab string, none string, missing string")
    for name in ("a", "ab", "none", "missing"):
        frame = fingerprints.add_fingerprint(frame, name, "f_" + name)
    f = {name: F.col("f_" + name) for name in ("a", "ab", "none", "missing")}
    row = frame.select(
        fingerprints.resemblance(f["a"], f["ab"]), fingerprints.containment(f["a"], f["ab"]), fingerprints.distinct_shingles(f["ab"]),
        fingerprints.merged(f["a"], f["ab"]) == f["ab"], fingerprints.resemblance(f["none"], f["missing"]), fingerprints.resemblance(f["a"], f["none"]),
    ).first()
    assert abs(row[0] - 0.5) < 0.15 and row[1] > 0.8 and abs(row[2] / 3_992 - 1) < 0.3 and tuple(row[3:]) == (True, 1.0, 0.0)


def test_next_document_crosses_every_range(spark):
    ids = [None, *range(0, 400, 3), 7, 7]
    frame = spark.createDataFrame([(i, f"{i}/{k}") for k, i in enumerate(ids)], "doc_id long, text string").repartition(4)
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next(frame, ["text"]).collect()}
    order = [r["text"] for r in frame.orderBy(F.asc_nulls_first("doc_id"), "text").collect()]
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, no_documents, tmp_path):
    import corpus_pipeline

    labels = pd.DataFrame({"doc_id": [1, 4], "quality": [1, 1], "toxic": [0, 0]})
    labels.to_parquet(os.path.join(tmp_path, "labels.parquet"))
    for docs in (documents, no_documents):
        kept = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.columns == docs.columns
        rows = {r["doc_id"]: r["text"] for r in kept.collect()}
        if docs is documents:
            assert {1, 4, 12}.issubset(rows) and rows[1] == dict(odd_texts())[1] and not {2, 3, 11} & set(rows)
            assert rows[6].split() == prose(5, 50).split()


def test_near_duplicates_with_repeated_and_null_ids(spark):
    import corpus_pipeline

    a, b, c = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, a), (None, prose(14, 80)), (None, prose(14, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (None, prose(14, 80))], key=str)
