"""Count the tokens of documents without encoding most of their words.

Most words of a text are whole entries of the vocabulary.  Which entries encode
to exactly one token when they stand alone is proved once, by running the merges
on every entry; such pieces then count as one without any merging.  Only the
remaining pieces go through the merges, once per worker and piece.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.pieces import LETTER, NUMBER, OTHER, SPACE, splitter
from rivulet.session import ship_package
from rivulet.tables import read_table

TOKEN_LIMIT = 1024
REMEMBERED = 400_000  # pieces whose counts a worker keeps


def _byte_letters() -> str:
    """The 256 printable characters that stand for the bytes in a byte-level vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


BYTE_LETTERS = _byte_letters()


def _spelled(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_LETTERS)


def check_kind(tokenizer_json: str) -> None:
    """Raise ValueError unless the file is a plain byte-level BPE, the only kind counted here."""
    spec = json.loads(tokenizer_json)
    pre = spec["pre_tokenizer"] or {}
    plain = spec["model"]["type"] == "BPE" and not spec["normalizer"] and pre.get("type") == "ByteLevel"
    trimmed = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    if not plain or pre.get("add_prefix_space") or not pre.get("use_regex", True) or trimmed:
        raise ValueError("token counts need a byte-level BPE without normaliser, prefix space or trimming tokens")


def whole_tokens(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that the merges turn into exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    byte_of = {ord(c): b for b, c in enumerate(BYTE_LETTERS)}
    found = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if len(tokenizer.model.tokenize(entry)) == 1:
            try:
                found.append(entry.translate(byte_of).encode("latin-1").decode())
            except UnicodeError:  # part of a character: never a piece by itself
                continue
    return found


class PieceCounts(dict):
    """Tokens per piece: one for the proved entries, merged on first sight for all others."""

    def __init__(self, tokenizer: Tokenizer, whole: tuple[str, ...]):
        super().__init__(dict.fromkeys(whole, 1))
        self.merge, self.whole = tokenizer.model.tokenize, whole

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = n = len(self.merge(_spelled(piece)))
        return n


@functools.lru_cache(maxsize=1)
def token_counter(tokenizer_json: str, whole: tuple[str, ...]):
    """A function from a text to its number of tokens; kept for the life of a worker."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces_of = tokenizer.pre_tokenizer.pre_tokenize_str

    def class_of(char: str) -> str:
        return next((c for c in (LETTER, NUMBER, OTHER) if len(pieces_of(c + char)) == 1), SPACE)

    split, counts = splitter(class_of), PieceCounts(tokenizer, whole)
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(text: str) -> int:
        parts = cut.split(text) if cut and any(s in text for s in special) else [text]
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit for every row of ``docs``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    ``tokenizers`` library.  Counts equal that library's, special strings inside
    texts included.  A null text counts as empty: 0 bytes, 0 tokens.  Only
    doc_id and text are read.
    """
    check_kind(tokenizer_json)
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((tokenizer_json, tuple(whole_tokens(tokenizer_json))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_in = token_counter(*shared.value)
        for batch in batches:
            counts = [tokens_in(text) if text else 0 for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document by ``byte_bpe_50k.json`` in ``tokenizers`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return count_tokens(read_table(spark, data_dir, "documents"), file.read())
