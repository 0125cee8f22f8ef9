"""Identify the language of texts with one bit-sliced Bloom filter over all languages.

A slot of the filter holds one bit per language.  Two hashes of an n-gram name
two slots; their common bits are the languages that the n-gram is typical of.
A text goes to the language with the most n-grams, after taking off the hits
that chance alone gives to a language whose part of the filter is fuller.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.splits import held_out
from rivulet.session import ship_package
from rivulet.tables import read_table

UNKNOWN = "und"
LENGTHS = (3, 5)  # bytes of an n-gram
SLOT_BITS = 20
FIT_DOCUMENTS = 6_000  # labelled documents to learn from, per language
HASH_RANGE = 1 << 60  # fine enough for a language of any size
GRAMS = 20_000  # most frequent n-grams of a language that enter the filter
TYPICAL = 0.5  # of the n-gram's share in the language where it is most frequent
BYTES_AT_ONCE = 1 << 20
LETTER = regex.compile(r"\p{L}")
GAP = b" " * max(LENGTHS)
LETTER_BYTES = bytes(b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256))


def gram_hashes(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """64-bit hashes of the n-grams at each byte, one array per length, and where each text starts.

    Letters count in lower case and everything else as a space; a gap keeps n-grams within one text.
    """
    data = [t.lower().encode().translate(LETTER_BYTES) + GAP for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    code = np.frombuffer(b"".join(data) + GAP, np.uint8).astype(np.uint64)
    n = int(sizes.sum())
    hashes = []
    for length in LENGTHS:
        gram = code[:n].copy()
        for i in range(1, length):
            gram |= code[i : n + i] << np.uint64(8 * i)
        gram = (gram + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
        hashes.append(gram ^ (gram >> np.uint64(29)))
    return hashes, np.cumsum(sizes) - sizes


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return (hashes >> np.uint64(40)) & mask, (hashes >> np.uint64(12)) & mask


def _portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


@dataclass
class LanguageFilter:
    """``masks[0, slot]`` has bit i set if an n-gram typical of ``languages[i]`` falls on the slot.

    Languages beyond the bits of a mask go on in ``masks[1]`` and so on.
    """

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilter:
        kinds = (np.uint8, np.uint16, np.uint32, np.uint64)
        kind = next((t for t in kinds if np.iinfo(t).bits >= len(languages)), np.uint64)
        bits = np.iinfo(kind).bits
        masks = np.zeros((-(-len(languages) // bits), 1 << SLOT_BITS), kind)
        for i, hashes in enumerate(grams):
            for slots in _slots(hashes):
                masks[i // bits, slots] |= kind(1 << i % bits)
        return cls(languages, masks)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its part of the corrected hits of all languages."""
        hashes, starts = gram_hashes(texts)
        kind = self.masks.dtype.type
        places = [divmod(i, np.iinfo(kind).bits) for i in range(len(self.languages))]
        chance = np.array([((self.masks[row] >> kind(bit)) & kind(1)).mean() ** 2 for row, bit in places])
        total = np.diff(np.append(starts, len(hashes[0]))) * len(hashes)
        hits = np.zeros((len(self.languages), len(texts)))
        for grams in hashes:
            first, second = _slots(grams)
            found = [masks[first] & masks[second] for masks in self.masks]
            for i, (row, bit) in enumerate(places):
                hits[i] += np.add.reduceat((found[row] >> kind(bit)) & kind(1), starts, dtype=np.int64)
        hits = np.maximum(0, (hits - chance[:, None] * total) / (1 - chance[:, None]))
        best, sums = hits.argmax(axis=0), hits.sum(axis=0)
        score = np.where(sums > 0, hits.max(axis=0) / np.maximum(sums, 1e-9), 1 / len(self.languages))
        return [self.languages[b] for b in best], score


def learnt_share(documents: int) -> int:
    """How much of HASH_RANGE picks about FIT_DOCUMENTS of so many documents."""
    return HASH_RANGE * min(FIT_DOCUMENTS, documents) // documents


def learn_languages(docs: DataFrame) -> LanguageFilter | None:
    """Learn from text and lang of about FIT_DOCUMENTS documents of each language; None without any.

    Rows with a null text or lang teach nothing.  Languages come in order of
    frequency, so that ties go to the commoner one.
    """
    ship_package(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda name: (-counts[name], name))
    if not languages:
        return None
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, learnt_share(n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < F.element_at(share, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            for name in set(names):
                own = [texts[i] for i in np.flatnonzero(names == name)]
                for a, b in _portions(own):
                    grams, n = np.unique(np.concatenate(gram_hashes(own[a:b])[0]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), grams.view(np.int64), n], ["lang", "gram", "n"]
                    )

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    top = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    grams = grams.withColumns({"share": share, "top": top}).where(F.col("top") <= 2 * GRAMS)
    most = F.max("share").over(Window.partitionBy("gram"))
    typical = grams.withColumn("most", most).where(F.col("share") >= TYPICAL * F.col("most"))
    typical = typical.withColumn("top", F.row_number().over(Window.partitionBy("lang").orderBy("top"))).where(F.col("top") <= GRAMS)
    rows = typical.select("lang", "gram").toPandas()
    return LanguageFilter.of(languages, [rows["gram"][rows["lang"] == n].to_numpy(np.int64).view(np.uint64) for n in languages])


def identify_languages(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """Return doc_id, lang_pred and score (0 to 1) for every row of ``docs``; only doc_id and text are read.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text where no model could be learnt.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if model and t and LETTER.search(t)]
            own = [texts[i] for i in lettered]
            for a, b in _portions(own):
                found, score = model.predict(own[a:b])
                scores[lettered[a:b]] = score
                for i, name in zip(lettered[a:b], found):
                    names[i] = name
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
