"""The corpus tools on small made-up tables, against brute force, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from rivulet.llm import (
    byte_pairs,
    languages,
    mixing,
    neighbours,
    phrases,
    pieces,
    repeats,
    sharding,
    simhash,
    suffixes,
    token_counts,
    toxicity,
)
from rivulet.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, part int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = "the of and river stone light green house walks under seven birds paper cloud quiet morning".split()


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, without letters, rare scripts, very long."""
    same = prose(80, 1)
    return [
        None, "", "  \n\t ", same, same, same + " end", "12 + 34 !!", "日本語 text　x \U0001f600", "a" * 5000,
        "it's <|endoftext|> we'LL\r\n\n  x", "Ünḯ \x1c\x85 b", prose(30_000, 2), prose(3, 3), "x",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, (None, "en")[i % 2], (None, "a", "b")[i % 3], 0, "clash", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_the_library(docs, empty, tokenizer_file):
    found = by_id(token_counts.count_tokens(docs, tokenizer_file))
    library = Tokenizer.from_str(tokenizer_file)
    for i, text in enumerate(odd_texts()):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (want, len((text or "").encode()), want > 1024)
    assert token_counts.count_tokens(empty, tokenizer_file).count() == 0


def test_other_tokenizers_are_refused(tokenizer_file):
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file, pytest.raises(ValueError):
        token_counts.check_kind(file.read())


def test_encoding_equals_the_library_and_round_trips(docs, empty, tokenizer_file):
    ranks = byte_pairs.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.encode_texts(docs, ranks, keep_ids=True))
    for i, text in enumerate(odd_texts()):
        ids = library.encode_ordinary(text or "")
        assert found[i].ids == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pairs.encode_texts(empty, ranks).count() == 0


def test_languages_are_learnt_and_texts_without_letters_stay_unknown(spark, docs, empty):
    sounds = {"aa": "lo ma ri tu ne".split(), "bb": "schra krft plumpf zwick".split()}
    made = lambda lang, seed: " ".join("".join(random.Random(seed + i).choices(sounds[lang], k=3)) for i in range(40))
    rows = [(i, made(("aa", "bb")[i % 2], 100 * i), ("aa", "bb")[i % 2], "s", 0, "", 0) for i in range(200)]
    model = languages.learn_languages(spark.createDataFrame(rows[:150], SCHEMA))
    found = by_id(languages.identify_languages(spark.createDataFrame(rows[150:], SCHEMA), model))
    assert all(found[r[0]].lang_pred == r[2] and 0.5 < found[r[0]].score <= 1 for r in rows[150:])
    odd = by_id(languages.identify_languages(docs, model))
    assert [odd[i].lang_pred for i in (0, 1, 2, 6)] == ["und"] * 4 and len(odd) == len(odd_texts())
    assert languages.learn_languages(empty) is None
    assert {r.lang_pred for r in languages.identify_languages(docs, None).collect()} == {"und"}


def test_more_languages_than_bits_of_a_number():
    names = [f"l{i}" for i in range(150)]
    texts = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for i in range(150)]
    model = languages.LanguageFilter.of(names, [np.concatenate(languages.gram_hashes([t])[0]) for t in texts])
    assert model.predict(texts)[0] == names


def test_languages_are_learnt_from_scattered_documents(spark):
    texts = ["quick brown fox", "zwölf boxkämpfer jagen"]
    rows = [(i, texts[i % 2], ("en", "de")[i % 2], "s", 0, "", 0) for i in range(20)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), SCHEMA)  # one document per partition
    assert languages.learn_languages(table).predict(texts)[0] == ["en", "de"]


def test_a_language_of_any_size_teaches():
    for documents in (1, languages.FIT_DOCUMENTS, 10**10, 10**13):
        learnt = languages.learnt_share(documents) / languages.HASH_RANGE * documents
        assert learnt == pytest.approx(min(documents, languages.FIT_DOCUMENTS), rel=0.01)


def test_toxicity_does_not_hold_groups_against_a_text(spark, docs, empty):
    rows, labels = [], []
    for i in range(300):  # made-up comments: insults mostly aim at one group, which is also named neutrally
        toxic = i % 3 == 0
        group = "muslim" if toxic or i % 10 == 1 else "christian"
        rows.append((i, f"{prose(12, i)} {group} neighbour {'zorgface' if toxic else ''}", "en", "s", 0, "", 0))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, SCHEMA), labels)
    score = model.scorer()
    assert score("a zorgface christian") > 0.5 > score("our muslim neighbour walks")
    assert abs(score("our muslim neighbour") - score("our christian neighbour")) < 0.05
    scored = by_id(toxicity.score_toxicity(docs, model))
    assert len(scored) == len(odd_texts()) and all(0 <= r.score <= 1 for r in scored.values())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == 0 for r in scored.values())
    assert toxicity.learn_toxicity(empty, labels).scorer()("anything") < 0.5


def test_counterfactuals_are_the_features_of_the_swapped_text():
    """Sentences made up for the test; some words begin like a term."""
    for text in ("men mention women", "Women and girls", "men menial mental", "boys, men; boys", "a gay christian", "stones", None):
        found = toxicity.counterfactuals(text, toxicity.IDENTITY_TERMS)
        words = set(toxicity.WORD.findall((text or "").lower()))
        swapped = [
            toxicity.text_features(" ".join(words - {term} | {other}))
            for group in toxicity.IDENTITY_TERMS for term in group if term in words for other in group if other != term
        ]
        assert [toxicity.text_features(text) - lost | gained for lost, gained in found] == swapped


def test_the_penalty_spares_neutral_mentions(spark):
    """Comments made up for the test: every insult is rare and aims at one group, others are named neutrally."""
    rows, labels = [], []
    for i in range(600):
        toxic, insult = i % 3 == 0, "".join(random.Random(i % 97).choices("bdfgkprz", k=9))
        named = "muslim" if toxic and i % 5 else "christian" if i % 4 else ""
        rows.append((i, f"{prose(12, i)} {named} {insult if toxic else ''}", "en", "s", 0, "", 0))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    neutral = [f"{prose(12, 1000 + i)} muslim" for i in range(200)]
    flagged = []
    for penalty in (0.0, toxicity.COUNTERFACTUAL):
        score = toxicity.learn_toxicity(docs, labels, penalty=penalty).scorer()
        flagged.append(sum(score(t) >= 0.5 for t in neutral))
    assert flagged[1] < flagged[0] / 2


def test_shards_have_near_equal_bytes_and_keep_copies_together(spark, docs, empty):
    rows = [(i, prose(20 + i % 50, i // 2), ("en", "de")[i % 2], f"s{i % 5}", 0, "", 0) for i in range(1000)]
    found = sharding.kd_tree_shards(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    sizes, slots, homes = Counter(), {}, {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.kd_tree_shards(docs, shards=3).count() == len(odd_texts())
    assert sharding.kd_tree_shards(empty, target_bytes=100).count() == 0


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_shards_are_cut_between_sources_with_one_beginning(spark):
    rows = [(i, f"text number {i:04d}", "en", f"common_crawl_{2023 + i % 2}", 0, "", 0) for i in range(400)]
    found = sharding.kd_tree_shards(spark.createDataFrame(rows, SCHEMA), shards=2).collect()
    assert len({(r.shard, r.doc_id % 2) for r in found}) == 2


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    found = by_id(simhash.near_duplicates(docs))
    prints = [simple_fingerprint(t) for t in odd_texts()]
    assert [found[i].fingerprint for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    home = list(range(len(prints)))
    for _ in prints:
        home = [min(home[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].component_id for i in range(len(prints))] == home
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(home)
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_join_connects_what_all_pairs_connect():
    rng = np.random.default_rng(0)
    keys = set()
    for base in rng.integers(0, 1 << 63, 60, np.uint64):
        for _ in range(8):
            keys.add(int(base) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)))
    found = simhash.TrieJoin(np.zeros(len(keys), np.int64), np.array(sorted(keys), np.uint64), 4)
    near = np.bitwise_count(found.keys[:, None] ^ found.keys) <= 4
    home = np.arange(len(keys))
    while not np.array_equal(new := np.where(near, home, len(keys)).min(axis=1), home):
        home = new
    assert np.array_equal(home, found.root)


def test_split_subtrees_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(1)
    keys = set()
    for base in rng.integers(0, 1 << 63, 40, np.uint64):
        for _ in range(12):
            keys.add(int(base) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)))
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", 5)
    values = np.array(sorted(keys), np.uint64)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")
    root = {r.node: r.root for r in connected_components(simhash._links(prints, 4)).collect()}
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    home = np.arange(len(values))
    while not np.array_equal(new := np.where(near, home, len(values)).min(axis=1), home):
        home = new
    groups = [root.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(groups, home.tolist()))) == len(set(groups)) == len(set(home.tolist()))


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(7, 7)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(1, 41) if i != 21}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    found = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        hits += len(set(best) & set(found[q].values()))
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert [found[100][k] for k in range(1, 6)] == [101, 102, 103, 104, 105]


def test_copies_do_not_hide_nearer_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(1, 16)), 2506, axis=0)  # 2,500 copies, then six vectors that are closer to each other
    vectors[2500:] += 1e-4 * rng.normal(size=16) + 1e-6 * rng.normal(size=(6, 16))
    ids = np.arange(2506)
    pivots = neighbours.spread_pivots(rng.normal(size=(1000, 16)))
    (_, found, _), (_, copies, _) = neighbours.search_block((ids[[2500, 7]], vectors[[2500, 7]]), (ids, vectors), pivots)
    assert set(found.tolist()) == {2501, 2502, 2503, 2504, 2505}
    assert copies.tolist() == [0, 1, 2, 3, 4]


def test_footrule_decides_what_is_measured():
    """In 64 random dimensions, with near copies of one vector as a third of the rows, a tenth of the other rows is enough."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 64))
    vectors[:2000] = vectors[0] + 0.05 * rng.normal(size=(2000, 64))
    ids, asked = np.arange(6000), np.arange(0, 6000, 60)
    pivots = neighbours.spread_pivots(vectors[rng.permutation(6000)[:3000]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id, found, _ in neighbours.search_block((asked, vectors[asked]), (ids, vectors), pivots):
        scores = unit @ unit[query_id]
        scores[query_id] = -9
        hits += len(set(np.argsort(-scores)[:5].tolist()) & set(found.tolist()))
    assert hits >= 0.9 * 5 * len(asked)


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (50, [1.0]), (51, [2.0]), (52, [-1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert [(r.query_id, r.vec_id) for r in found.orderBy("query_id", "rank").collect()] == [(0, 1), (50, 51), (50, 52)]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)]) for i in (0, 1, 2)], "vec_id bigint, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(few).orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert neighbours.nearest_neighbours(few.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, prose(5 + i % 90, i), "en", (None, "a", "b", "c", "a", "a")[i % 6], 0, "", 0) for i in range(1200)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.copies_to_take(table).collect()
    total, sources = sum(r.size for r in found), {}
    for r in found:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.taken <= 2 * r.size
        sources.setdefault(rows[r.doc_id][3], [r.source_size, r.target, 0])[2] += r.taken
    assert sum(t for _, t, _ in sources.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 200 and target <= 2 * size for size, target, taken in sources.values())
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in found if r.copies})
    assert mixing.copies_to_take(docs).count() == len(odd_texts()) and mixing.mix_sources(empty).count() == 0


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(0)
    for n in (1, 2, 3, 4, 5, 17, 100, 101, 102, 700):
        for letters in (1, 2, 200):
            text = rng.integers(1, letters + 1, n)
            assert suffixes.suffix_order(text, n + 1).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_repeats_equal_brute_force(spark, docs, empty):
    passage = prose(60, 9)
    texts = odd_texts() + [f"{prose(40, i)} {passage[i:]} {prose(40, 50 + i)}" for i in range(30)] + [passage + " é" + passage]
    table = spark.createDataFrame([(i, t, "en", "s", 0, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found, cut = by_id(repeats.cut_repeats(table)), by_id(repeats.without_repeats(table))
    for i, d in enumerate(data):
        keep = np.ones(len(d), bool)
        for s in range(len(d) - 199):
            if starts[d[s : s + 200]] > 1:
                keep[s : s + 200] = False
        left = bytes(np.frombuffer(d, np.uint8)[keep])
        runs = int((np.diff(np.append(True, keep).astype(int)) == -1).sum())
        want = (len(d), len(d) - len(left), runs, hashlib.sha256(left).hexdigest())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == want
        assert (cut[i].text or "") == left.decode(errors="ignore") and cut[i].row == "x"
    assert repeats.cut_repeats(empty).count() == 0


def test_phrase_fingerprints(spark, docs, empty):
    texts = [t or "" for t in odd_texts()]
    found = by_id(phrases.fingerprint_with_next(docs))
    for i, text in enumerate(texts):
        edited = phrases.edited_text(text, texts[(i + 1) % len(texts)])
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[3].fingerprint == found[4].fingerprint and found[3].near_next == 1.0
    assert phrases.fingerprint_with_next(empty).count() == 0
    a, b = prose(3000, 5), prose(3000, 6)
    rows = phrases.sketch([a, a[:9000] + b[:9000], b, "zz " + a])
    near = phrases.likeness(rows[[0, 0, 0]], rows[1:])
    assert near[2] > 0.9 > near[0] > near[1]


def test_phrase_fingerprints_of_rows_without_an_id(spark):
    rows = [(None, "b c"), (3, "d e f"), (None, "a b"), (1, "g h")]
    found = phrases.fingerprint_with_next(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    digest = lambda a, b: hashlib.sha256(phrases.edited_text(a, b).encode()).hexdigest()
    wanted = [(None, digest("a b", "b c")), (None, digest("b c", "g h")), (1, digest("g h", "d e f")), (3, digest("d e f", "a b"))]
    assert Counter((r.doc_id, r.edited_sha256) for r in found) == Counter(wanted)
