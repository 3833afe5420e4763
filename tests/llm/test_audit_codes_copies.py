"""The filter audit, vector codes and exact copies against plain versions of what they return."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest

from logfit.llm import jobs
from logfit.llm.exact_duplicates import exact_duplicates
from logfit.llm.vector_codes import decode_vectors, encode_vectors, learn_codebooks, usable_vectors

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, part string"


def some_documents() -> list[tuple]:
    """Made-up texts: short, repetitive, shouting, with symbols, copied, spaced otherwise, empty and null."""
    r = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", " \t\n", "A", "naïve Ünicode ☃ " * 30, " x y"]
    for i in range(120):
        text = " ".join(r.choices(words[: r.choice([20, 70, 400])], k=r.choice([5, 49, 50, 120])))
        if i % 4 == 0:
            text = text.upper()
        if i % 5 == 0:
            text += r.choice("#$%&*|")
        texts.append(text)
    texts += [texts[10]] * 40 + [texts[11].replace(" ", "\r\n ")] * 3 + [texts[12].replace(" ", "")] + ["x" * 100_000]
    order = list(range(len(texts)))
    r.shuffle(order)
    return [(i * 3, texts[k], None, r.choice(["a", "b", "", None]), 0, "r", "p") for i, k in enumerate(order)]


def test_filter_audit_equals_applying_every_order(spark, tmp_path):
    documents = some_documents()
    labels = [(i, k % 2 if k % 7 else None, int(k % 3 == 0)) for k, (i, *_) in enumerate(documents) if k % 5]
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    label, seen, failing = {i: rest for i, *rest in labels}, set(), []
    for i, text, _, source, *_ in documents:  # ids ascend
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        failing.append((source or "", fails, *label.get(i, (None, None))))
    expected, shapley = {}, {}
    for part in {p for p, *_ in failing}:
        for order in permutations("ABCDE"):
            left, gone = [f for f in failing if f[0] == part], []
            for step, name in enumerate(order, 1):
                out = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                alone = sum(f[1][name] and sum(f[1].values()) == 1 for f in failing if f[0] == part)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(f[1][name] for f in gone), alone, sum(f[2] == 1 for f in out), sum(f[3] == 1 for f in out),
                ]
                gone += out
                shapley[part, name] = shapley.get((part, name), 0) + len(out)
    found = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in found} == {
        key: [*row, shapley[key[0], key[1][key[2] - 1]]] for key, row in expected.items()
    }
    assert len(found) == 3 * 120 * 5


def plain_codes(vectors: dict[int, list[float]]) -> tuple[list, dict]:
    """Codebooks and codes by plain loops."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // 16
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for v in list(whole.values())[:64]] for p in range(16)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(16):
            near = {}
            for v in whole.values():
                near.setdefault(nearest(p, part(v, p))[1], []).append(part(v, p))
            books[p] = [[sum(c) // len(near[k]) for c in zip(*near[k], strict=True)] if k in near else e for k, e in enumerate(books[p])]
    return books, {i: [nearest(p, part(v, p)) for p in range(16)] for i, v in whole.items()}


def test_vector_codes_equal_plain_loops(spark, tmp_path):
    r = np.random.default_rng(3)
    vectors = {i * 2: (r.normal(size=48) * 0.1).astype(np.float32).tolist() for i in range(300)}
    vectors |= {1_000 + i: vectors[0] for i in range(80)} | {5_000: [1e6] * 48}
    odd = [None, [], [1.0] * 7, [1.0] * 32, [float("nan")] * 48, [float("-inf")] * 48, [None, *[1.0] * 47]]
    label = lambda i: None if i % 3 == 0 else i % 4
    rows = [(i, v, label(i), "c") for i, v in vectors.items()] + [(-9 + k, v, 1, "c") for k, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    books, codes = plain_codes(vectors)
    of_label = {}
    for i, code in codes.items():
        of_label[label(i)] = of_label.get(label(i), 0) + sum(d for d, _ in code)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {row["vec_id"]: tuple(row)[1:] for row in jobs.vector_codes(spark, str(tmp_path)).collect()}
    assert found == {
        i: ("".join(f"{k:02x}" for _, k in code), sum(d for d, _ in code), of_label[label(i)], digest) for i, code in codes.items()
    }


def test_decoded_vectors_are_as_far_off_as_their_error(spark):
    r = np.random.default_rng(4)
    table = spark.createDataFrame([(i, r.normal(size=16).tolist()) for i in range(40)], "vec_id long, embedding array<double>")
    books = learn_codebooks(usable_vectors(table, parts=4), parts=4, entries=5)
    coded = encode_vectors(table, books).toPandas()
    off = np.floor(np.stack(coded["embedding"]) * 256) - decode_vectors(coded["code"], books) * 256
    assert (off**2).sum(axis=1).tolist() == coded["error"].tolist()


def test_no_vectors_no_codes(spark, tmp_path):
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.vector_codes(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("fan_in", [2, 64])
def test_exact_duplicates_equal_grouping_by_text(spark, fan_in):
    documents = some_documents()
    bare = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = {}
    for i, text, *_ in documents:
        groups.setdefault(bare(text), []).append((-len(text or ""), i))
    table = spark.createDataFrame(documents, DOCUMENTS).repartition(9)
    found = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(table, fan_in=fan_in).collect()}
    expected = {}
    for i, text, *_ in documents:
        own = groups[bare(text)]
        keep = min(own)[1]
        expected[i] = (keep, len(own), keep == i, hashlib.sha256(bare(text).encode()).digest())
    assert found == expected


def test_repeated_rows_keep_one(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "ab "), (None, None), (None, None), (2, "c"), (3, "c ")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), fan_in=2).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 2, False), (0, 2, True), (1, 3, False), (1, 3, False), (1, 3, True), (3, 2, False), (3, 2, True),
    ]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.exact_copies(spark, str(tmp_path)).collect() == []
    assert jobs.filter_interactions(spark, str(tmp_path)).collect() == []
