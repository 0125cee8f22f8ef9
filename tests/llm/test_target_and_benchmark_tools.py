"""Resampling towards a target, benchmark passages and vector codes, against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import decontamination, resampling, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id bigint, text string, source string, n_words string, at int, bucket int"
ITEMS = "item_id bigint, text string, doc_id string, items string"
VOCABULARY = [a + b for a in "bdklmrst" for b in ("a", "e", "o", "Ü")]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, without words, repeated, glued, very long."""
    return [None, "", " \n--", "x", "ÉCOLE École école", prose(40, 1), prose(40, 1), "word " * 400, prose(9, 2), "a" * 9000, prose(30_000, 3)]


def frame(spark, texts, schema=DOCS, ids=None):
    """A table with columns that clash with names used inside the tools."""
    width = len(schema.split(",")) - 2
    clash = ["clash", "clash", 1, 1][:width]
    return spark.createDataFrame([(i, t, *clash) for i, t in zip(ids or range(len(texts)), texts)], schema)


# --- resampling ---------------------------------------------------------------


def resampled(docs, target, percent, least_words, longest_run, buckets, seed=2024):
    def features(text):
        own = words(text)
        runs = [" ".join(own[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(own) - n + 1)]
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for text in side for b in features(text)) for side in ([text for _, text in docs], target))
    size_s, size_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size_s + buckets) / ((s[b] + 1) * (size_t + buckets))))
    rows = []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append([doc_id, len(own), weight, score, None, len(words(text))])
    eligible = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(eligible[: len(eligible) * percent // 100]):
        row[4] = place + 1
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_equals_brute_force(spark, longest_run):
    texts = odd_texts() + [prose(15 + i % 20, i) for i in range(300)]
    target = [prose(30, 9), None, "", "ba be bo " * 20]
    settings = {"percent": 30, "least_words": 20, "longest_run": longest_run, "buckets": 97}
    found = resampling.resample(frame(spark, texts), frame(spark, target, ITEMS), **settings)
    assert sorted(map(tuple, found.collect())) == resampled(list(enumerate(texts)), target, **settings)


def test_resampling_draws_repeated_rows_one_by_one(spark):
    texts = [prose(30, 1)] * 50
    docs = frame(spark, texts, ids=[None] * 20 + [7] * 30)
    found = resampling.resample(docs, frame(spark, [prose(9, 1)], ITEMS), percent=50).collect()
    assert len(found) == 50 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 26))


def test_resampling_of_empty_tables(spark):
    nothing, items = frame(spark, []), frame(spark, [prose(30, 1)], ITEMS)
    assert resampling.resample(nothing, items).count() == 0
    docs = frame(spark, [prose(30, i) for i in range(20)])
    assert sum(r["rank"] is not None for r in resampling.resample(docs, frame(spark, [], ITEMS)).collect()) == 2


def test_quickselect_finds_every_place_among_ties(spark):
    keys = [(random.Random(i).randrange(5), random.Random(-i).randrange(40)) for i in range(200)]
    table = spark.createDataFrame(keys, "loss bigint, doc_id bigint")
    for k in (1, 2, 99, 200):
        assert tuple(resampling.kth_key(table, k)) == sorted(keys)[k - 1]
    assert resampling.kth_key(table, 0) is None


# --- benchmark passages -------------------------------------------------------


def benchmark_hits(texts, items):
    known = defaultdict(set)
    for item_id, text in items:
        own = words(text)
        length = min(10, len(own))
        for i in range(len(own) - length + 1) if length else ():
            known[tuple(own[i : i + length])].add(str(item_id))
    for text in texts:
        own, hit, found = words(text), set(), set()
        for length in {len(passage) for passage in known}:
            for i in range(len(own) - length + 1):
                if ids := known.get(tuple(own[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= ids
        yield len(own), len(hit), sorted(found), bool(hit)


def check_passages(spark, texts, items):
    table = spark.createDataFrame([(i, t, "clash", "clash") for i, t in items], ITEMS)
    found = decontamination.find_benchmark_passages(frame(spark, texts), table).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(benchmark_hits(texts, items))
    return found


def test_benchmark_passages_equal_brute_force(spark):
    items = [(i, prose(12 + i, 50 + i)) for i in range(30)] + [(1, prose(25, 3)), (40, None), (41, "!"), (42, prose(20, 50))]
    long = prose(500, 7).split()
    texts = odd_texts()
    for i, (_, text) in enumerate(items[:30]):
        own = text.upper().split()
        # A whole item, a part of it that is long enough, and one that is a word too short.
        for part in (own, own[1:11], own[:9]):
            texts.append(" ".join(long[: 17 * i % 50] + part + long[: i % 4]).replace(" ", "\n-", 3))
    found = check_passages(spark, texts, items)
    assert sum(r["contaminated"] for r in found) >= 60


def test_short_items_match_as_a_whole(spark):
    items = [(n, prose(n, 70 + n)) for n in range(1, 10)]
    texts = [prose(40, 1), *(f"{prose(5, n)} {text} {text}" for n, text in items), *(text for _, text in items), ""]
    check_passages(spark, texts, items)


def test_items_and_documents_that_share_one_passage(spark):
    passage = prose(14, 5)
    items = [(i, f"{prose(6, i)} {passage}") for i in range(60)]
    found = check_passages(spark, [f"{passage} {prose(5, -i)}" for i in range(200)], items)
    assert all(len(r["items"]) == 60 for r in found)


def test_benchmark_passages_of_empty_tables(spark):
    docs, items = frame(spark, odd_texts()), frame(spark, [prose(20, 1)], ITEMS)
    assert decontamination.find_benchmark_passages(frame(spark, []), items).count() == 0
    assert not any(r["contaminated"] for r in decontamination.find_benchmark_passages(docs, frame(spark, [], ITEMS)).collect())


def test_an_item_without_an_id_marks_words_but_is_not_listed(spark):
    text = prose(12, 1)
    items = spark.createDataFrame([(None, text, "", "")], ITEMS)
    row = decontamination.find_benchmark_passages(frame(spark, [text]), items).first()
    assert (row["n_hit"], row["items"], row["contaminated"]) == (12, [], True)


# --- vector codes ---------------------------------------------------------------


def coded(rows, parts, entries, rounds):
    """Codes, errors and the final codebooks by plain k-means."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v in kept], np.int64).reshape(len(kept), parts, -1)
    books = vectors[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        far = ((vectors[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if turn < rounds:
            for part, entry in np.ndindex(*books.shape[:2]):
                own = vectors[code[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return [(i, bytes(c.tolist()), int(e), digest) for (i, _), c, e in zip(kept, code, far.min(axis=2).sum(axis=1))]


def vector_rows(n: int, width: int) -> list:
    made = np.random.default_rng(n)
    centres = made.normal(size=(5, width))
    return [(i, (centres[i % 5] + made.normal(scale=0.3, size=width)).astype(np.float32).tolist()) for i in range(n)]


def vector_table(spark, rows):
    data = [(i, v, i % 3 if i % 4 else None, b"clash") for i, v in rows]
    return spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int, code binary")


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_vector_codes_equal_plain_k_means(spark, rounds):
    rows = vector_rows(400, 12)
    same = rows[7][1]
    rows += [(400, None), (401, [None] + same[1:]), (402, [math.nan] + same[1:]), (403, [math.inf] + same[1:])]
    rows += [(410 + i, same) for i in range(50)] + [(500, [0.0] * 12)]
    found = vector_codes.encode_vectors(vector_table(spark, rows), parts=4, entries=16, rounds=rounds)
    found = sorted((r["vec_id"], bytes(r["code"]), r["error"], r["codebooks_sha256"]) for r in found.collect())
    assert found == coded(rows, 4, 16, rounds)


def test_bounds_confirm_codes_without_measuring_all_again():
    vectors = np.array([v for _, v in vector_rows(2000, 4)]) * 256 // 1
    vectors = vectors.astype(np.int64).reshape(-1, 1, 4)
    history, codes = [vectors[:5].swapaxes(0, 1).copy()], vector_codes.Codes(len(vectors), 1)
    measured = []
    for _ in range(4):
        measured.append(vector_codes.assign(vectors, codes, history, vector_codes.longest_moves(history)))
        means = [vectors[codes.code[:, 0] == e, 0].sum(axis=0) // max(1, (codes.code == e).sum()) for e in range(5)]
        history.append(np.array([means]))
    assert measured[0] == 2000 and measured[-1] < 200


def test_vector_codes_of_few_and_of_other_vectors(spark):
    few = vector_rows(3, 12)
    table = vector_table(spark, few + [(9, [1.0] * 8), (10, [1.0] * 7), (11, [])])
    found = {r["vec_id"]: r for r in vector_codes.encode_vectors(table, parts=4).collect()}
    assert set(found) == {0, 1, 2, 9} and all(r["error"] == 0 for r in found.values())
    assert found[9]["codebooks_sha256"] != found[0]["codebooks_sha256"]
    assert vector_codes.encode_vectors(vector_table(spark, [])).count() == 0
