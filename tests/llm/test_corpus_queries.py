"""The corpus jobs over whole tables against plain Python.

All texts, addresses, card numbers and secrets below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesforge.llm import pii, queries
from salesforge.llm.tokens import tokenizer_json

TEXTS = [
    "a.b@c.d.e@f.gh x@y 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 4111-1111-1111-1112",
    "é🙂 jo@mail.example, +44 (20) 7946 0958 or +1 2 and 0010.020.3.4",
    "5500005555555559 1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1",
    "+12345678901 +1234567890123456 a@b.c..d @b.c",
    None,
    "",
]


@pytest.fixture(scope="module", params=["odd", "made"])
def source(request, data_dir, spark, tmp_path_factory):
    if request.param == "odd":
        return os.path.join(data_dir, "odd")
    folder = str(tmp_path_factory.mktemp("made"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(source):
    table = pq.read_table(f"{source}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return [(i, text or "") for i, text in zip(table["doc_id"], table["text"])]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(_digits(s)) <= 15),
}


def test_personal_data_of_every_text(spark, source, texts):
    expected = []
    for i, text in texts:
        spans = [
            (m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(BASE.items()) for m in re.finditer(pattern, text) if valid(m[0])
        ]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected.append((i, *[sum(s[2] == kind for s in spans) for kind in BASE], hashlib.sha256(listed.encode()).hexdigest()))
    assert sorted(tuple(r)[:6] for r in queries.personal_data(spark, source).collect()) == sorted(expected)


def test_ids_read_back_from_token_files(spark, source, texts):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json")), 0, []
    for i, text in sorted(texts):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_documents(spark, source).collect())) == expected


def _shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def _alike(a: str, b: str) -> float:
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_estimate_how_alike_texts_are(spark, source, texts):
    ordered = sorted(texts)
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, source).collect()}
    assert len(found) == len(ordered)
    errors = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [abs(found[i].near_edited - _alike(text, edited)), abs(found[i].near_next - _alike(text, following))]
    assert max(errors) < 0.2 and np.mean(errors) < 0.03


def test_secrets_need_a_random_look_and_a_telling_word(spark):
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    texts = [
        f'token = "{secret}" and more',
        f"API_KEY={secret.upper()}",
        f"the commit {secret} is fine",
        "a key page: articles/2020/01/17/how-to-find-the-right-key",
        "password: " + "a" * 40,
        "x" * 300_000 + " secret " + secret,
    ]
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(documents).collect()}
    assert masked == {
        0: 'token = "[secret]" and more', 1: "API_KEY=[secret]", 2: texts[2], 3: texts[3], 4: texts[4], 5: "x" * 300_000 + " secret [secret]"
    }
