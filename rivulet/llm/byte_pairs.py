"""Byte-level BPE as relational queries: encode texts to token ids and decode them again.

Every task gives the words it has not met before to a DuckDB session of its own.
There a recursive query holds one row per word and token position, joins
neighbouring tokens with the merge table and contracts each word's leftmost pair
of lowest rank, until no pair is left; an ordered aggregation spells out the ids
and, through the vocabulary, the bytes they stand for.  Pieces of over 300 bytes without
a break, such as rules of dashes or encoded images, go to the library's own merge loop.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.pieces import LETTER, NUMBER, OTHER, PATTERN, SPACE, splitter
from rivulet.session import ship_package
from rivulet.tables import read_table

REMEMBERED = 1_100_000  # words whose ids a worker keeps
LONG_PIECE = 300  # bytes; the query keeps every state of a word, which would grow with the square of its length
WORDS_AT_ONCE = 40_000

# A token's spot is its word's number times 512 plus its position, so that one key joins neighbours.
# The session has one thread, so aggregation meets the tokens of a word in the order of the inner query.
ENCODE_WORDS_SQL = """
WITH RECURSIVE step AS (
  SELECT spot >> 9 AS word, spot, spot + 1 AS next_spot, id, false AS done FROM first_tokens
  UNION ALL
  SELECT s.word, spot, CASE WHEN spot = pair_spot THEN after_pair ELSE next_spot END,
         CASE WHEN spot = pair_spot THEN merged ELSE id END, pair_spot IS NULL
  FROM step s LEFT JOIN (
    SELECT a.word, min(merged)::INT AS merged, (min(merged << 32 | a.spot) & 4294967295)::INT AS pair_spot,
           arg_min(b.spot, merged << 32 | a.spot) AS second_spot,
           arg_min(b.next_spot, merged << 32 | a.spot) AS after_pair
    FROM step a JOIN step b ON a.next_spot = b.spot
    JOIN merges ON a.id::BIGINT << 32 | b.id = pair
    GROUP BY a.word
  ) best ON s.word = best.word
  WHERE NOT done AND spot IS DISTINCT FROM second_spot
)
SELECT word, string_agg(id, ' ') AS ids, string_agg(bytes, '') AS decoded
FROM (SELECT word, id, bytes FROM step JOIN vocabulary USING (id) WHERE done ORDER BY spot)
GROUP BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _class_by_library(ranks: dict[bytes, int]):
    """Ask the library for a character's class: only within one piece does its first byte merge with a neighbour."""
    heads = (LETTER, NUMBER, OTHER)
    pairs = [bytes([ord(h), b]) for h in heads for b in range(0x80, 0x100)]
    vocabulary = {t: i for i, t in enumerate([bytes([b]) for b in range(256)] + pairs)}
    probe = tiktoken.Encoding("probe", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    return lambda char: next((h for h in heads if probe.encode_ordinary(h + char)[0] > 255), SPACE)


class WordEncoder:
    """Ids and decoded bytes of words, worked out in batches by DuckDB and remembered."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        self.remembered = remembered
        self.split = splitter(_class_by_library(ranks))
        self.known: dict[str, tuple[str, bytes]] = {}  # ids and decoded bytes
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        parts = [(ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t))]
        left, right, merged = zip(*[p for p in parts if None not in p])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._load("merges", pair=np.array(left, np.int64) << 32 | np.array(right, np.int64), merged=np.array(merged, np.int64))
        self._load("vocabulary", id=np.array(list(ranks.values()), np.int32), bytes=[t.hex() for t in ranks])

    def _load(self, name: str, **columns) -> None:
        self.db.register("loaded", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loaded")
        self.db.unregister("loaded")

    def _learn(self, words: list[str]) -> None:
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        starts = np.cumsum(lengths) - lengths
        self._load(
            "first_tokens",
            spot=(np.arange(lengths.sum()) + np.repeat((np.arange(len(words)) << 9) - starts, lengths)).astype(np.int32),
            id=self.byte_ids[np.frombuffer(b"".join(data), np.uint8)],
        )
        for word, ids, decoded in self.db.execute(ENCODE_WORDS_SQL).fetchall():
            self.known[words[word]] = ids, bytes.fromhex(decoded)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """For each text its ids, separated by spaces, and the bytes they decode to."""
        pieces = [self.split(t) for t in texts]
        used = set().union(*pieces)
        if len(self.known) + len(used) > self.remembered:
            # Words learnt first are mostly the frequent ones.
            kept = used.union(itertools.islice(self.known, self.remembered // 2))
            for word in self.known.keys() - kept:
                del self.known[word]
        new = [w for w in used if w not in self.known]  # a set difference would pass over all remembered words
        for word in [w for w in new if len(w) > LONG_PIECE // 4 and len(w.encode()) > LONG_PIECE]:
            ids = self.whole.encode_ordinary(word)
            self.known[word] = " ".join(map(str, ids)), b"".join([self.tokens[i] for i in ids])
        new = [w for w in new if w not in self.known]
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i : i + WORDS_AT_ONCE])
        for words in pieces:
            found = list(map(self.known.__getitem__, words))
            yield " ".join([ids for ids, _ in found]), b"".join([decoded for _, decoded in found])


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: tuple[tuple[bytes, int], ...], remembered: int) -> WordEncoder:
    return WordEncoder(dict(vocabulary), remembered)


def _in_portions(texts: list[str], most: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= most:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = False, remembered: int = REMEMBERED) -> DataFrame:
    """Return doc_id, n_tokens, ids_sha256 and decoded_sha256 for every row of ``docs``.

    ``ids_sha256`` digests the decimal ids joined by one space, ``decoded_sha256``
    the decoded bytes.  With ``keep_ids`` the ids themselves follow as an array.
    ``remembered`` bounds the words a worker keeps, at about 400 bytes each.
    A null text counts as empty and has no tokens.  Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
        + ([("ids", pa.list_(pa.int32()))] if keep_ids else [])
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, remembered)
        for batch in batches:
            at = 0
            for portion in _in_portions([t or "" for t in batch["text"].to_pylist()]):
                rows = []
                for ids, decoded in encoder.encode(portion):
                    digests = [hashlib.sha256(x).hexdigest() for x in (ids.encode(), decoded)]
                    row = [ids.count(" ") + 1 if ids else 0, *digests]
                    rows.append([*row, np.array(ids.split(), np.int32)] if keep_ids else row)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(rows)), *columns], schema=schema)
                at += len(rows)

    out = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, out + (", ids array<int>" if keep_ids else ""))


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents by ``byte_bpe_50k.tiktoken`` in ``tokenizers`` (default: $TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(read_table(spark, data_dir, "documents"), ranks)
