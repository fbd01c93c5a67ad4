"""Near duplicates, tokenizer alignment and the filter audit against brute
force, through the registered queries' functions, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesforge.llm import alignment, queries, sketches
from salesforge.llm.bpe import byte_characters
from tests.llm.test_corpus_operators import odd_texts, prose


def corpus() -> list[tuple[int, str | None, str | None]]:
    """Odd texts, families of edited copies and some with symbols and capitals."""
    chosen = random.Random(3)
    rows = [(i, t, "a") for i, t in odd_texts() if i is not None]
    for family in range(4):
        words = prose(family + 50, 120).split()
        for copy in range(25):
            edited = [w if chosen.random() > 0.004 * copy else "new" + str(chosen.random()) for w in words]
            rows.append((100 * family + copy + 100, " ".join(edited), chosen.choice(["a", "b", None])))
    rows += [(600, "  two  spaces\tand ▁ <s> marks", "b"), (601, "SHOUT & " * 30, "b"), (602, "it's <|endoftext|> é\n\nà", None)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with documents and labels; extra columns have clashing names."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(*r, 1.0, "x") for r in corpus()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, pair double, block string")
    documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] % 3 == 0), int(r[0] % 7 == 0)) for r in rows if r[0] % 2] + [(601, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", [queries.near_duplicate_documents, queries.aligned_tokens, queries.filter_interactions])
def test_empty_tables_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).count() == 0


def test_near_duplicates_match_all_pairs(spark, folder):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t, _ in corpus()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r[0]: tuple(r[1:]) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_registers_merge_and_estimate_similarity():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 3_000, "u8")
    a, b = hashes[:2_000], hashes[500:]  # 1500 of 3000 in common
    both = sketches.registers([a, b, hashes])
    assert (sketches.merged(both[0], both[1]) == both[2]).all()
    assert abs(sketches.estimated_similarity(both[0], 2_000, both[1:2], np.array([2_500]))[0] - 0.5) < 0.15


def test_alignment_matches_overlapping_bytes(spark, folder):
    tokenizers = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    byte, names = {c: i for i, c in enumerate(byte_characters())}, {i: t for t, i in a.get_vocab().items()}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    measured, links, documents = {}, {}, Counter()
    for doc_id, text, _ in corpus():
        data, spans = b" " + (text or "").encode(), []
        for ids, of in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in names[i])), (b.encode(text or ""), piece)):
            ends = np.cumsum([len(of(i)) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)) if b"".join(map(of, ids)) == data else None)
        if not text or None in spans:
            measured[doc_id], links[doc_id] = (0, 0, 0, ""), []
            continue
        own, first = [], 0
        for start, end, i in spans[0]:
            while spans[1][first][1] <= start:
                first += 1
            own += [(i, j) for s, _, j in spans[1][first : first + 50] if s < end]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        at, groups = {e: k for k, e in enumerate(cuts)}, [([], []) for _ in cuts]
        for side, tokens in enumerate(spans):
            k = 0
            for _, end, i in tokens:
                groups[k][side].append(str(i))
                k = at.get(end, k - 1) + 1
        written = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        measured[doc_id] = (len(spans[0]), len(spans[1]), len(cuts), hashlib.sha256(written.encode()).hexdigest())
        links[doc_id] = own
        documents.update(set(own))
    best = defaultdict(int)
    for (i, _), count in documents.items():
        best[i] = max(best[i], count)
    for r in queries.aligned_tokens(spark, folder).collect():
        own = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == measured[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(documents[p] == best[p[0]] for p in own), sum(documents[p] for p in own))


def test_bitmaps_give_back_documents_and_repeated_links():
    chosen = np.random.default_rng(4)
    places, pairs = chosen.integers(0, 900, 30_000), chosen.zipf(1.3, 30_000) % 500
    rows, total = alignment.postings(places, pairs, 900), Counter()
    documents, owner = alignment.opened(rows["bits"].chunk(0), rows["size"].to_numpy().astype("i8"))
    pair, plane = rows["pair"].to_numpy(), rows["plane"].to_numpy()
    for document, k in zip(documents.tolist(), owner.tolist()):
        total[document, int(pair[k])] += 1 << max(int(plane[k]), 0)
    assert total == Counter(zip(places.tolist(), pairs.tolist()))


def test_filter_audit_matches_removal_in_every_order(spark, folder):
    labels = defaultdict(lambda: (False, False))
    labels |= {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    first, parts = {}, defaultdict(list)
    for i, text, _ in corpus():
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, source in corpus():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": i > first[text]}
        parts[source or ""].append(({f for f, failed in fails.items() if failed}, *labels[i]))
    expected = {}
    for part, rows in parts.items():
        by_filter, steps = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                by_filter[f] += len(gone)
                failing, alone = sum(f in r[0] for r in rows), sum(r[0] == {f} for r in rows)
                steps[order, step] = (len(left), len(gone), failing - len(gone), alone, sum(r[1] for r in gone), sum(r[2] for r in gone))
        expected |= {(part, order, step): (*row, by_filter[order[step - 1]]) for (order, step), row in steps.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in queries.filter_interactions(spark, folder).collect()} == expected
