"""Find benchmark passages in documents by winnowing.

A passage is a run of words of a benchmark item.  Its fingerprint is the
smallest hash among the shorter runs of words (grams) inside it, so a document
that holds the passage has the same fingerprint at that place: no shared
passage is missed.  Places whose fingerprint no item has are dropped while the
documents are scanned; the rest are joined with the items' fingerprints and
extended to the whole passage, word for word.  Everything is built from
DataFrame functions, and no text is shuffled but the places that may match.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.constants import constant_array
from rivulet.llm.storage import written
from rivulet.tables import read_table

PASSAGE = 10  # words
GRAM = 5  # words of a hashed run
# ASCII without digits and lower-case letters; applied after lower-casing.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Numbers of 64 bits in the table of known fingerprints: the least, and the most (2 MB).
LEAST_SLOTS, MOST_SLOTS = 1 << 14, 1 << 18


def words(text: Column) -> Column:
    """Words of a text, ASCII letters in lower case; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, GAP), ""), F.array().cast("array<string>"))


def _starts(length: int) -> Column:
    """Every place where a run of ``length`` words begins."""
    return _if_long_enough(length, F.sequence(F.lit(0), F.col("n_words") - length))


def _if_long_enough(length: int, places: Column) -> Column:
    return F.when(F.col("n_words") >= length, places).otherwise(F.array().cast("array<int>"))


def _grams(length: int) -> str:
    """Name of the column of gram hashes for passages of ``length`` words; short passages are one gram."""
    return f"grams_{min(length, GRAM)}"


def with_grams(texts: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Add the words of ``text``, their number and the hashes of the grams in passages of these lengths."""
    rows = texts.withColumn("words", words(F.col("text"))).withColumn("n_words", F.size("words"))
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))

    def gram_of(n: int) -> Callable[[Column], Column]:
        return lambda at: F.xxhash64(*[F.col("hashes")[at + i] for i in range(n)])

    return rows.withColumns({_grams(n): F.transform(_starts(n), gram_of(n)) for n in {min(n, GRAM) for n in lengths}})


def fingerprint(at: Column, length: int) -> Column:
    """Smallest hash among the grams of the ``length`` words from ``at`` on."""
    inside = [F.col(_grams(length))[at + i] for i in range(max(1, length - GRAM + 1))]
    return F.least(*inside) if len(inside) > 1 else inside[0]


def passages(length: int, starts: Column) -> Column:
    """The passages of ``length`` words at ``starts``: place, length, fingerprint and text."""
    return F.transform(
        starts,
        lambda at: F.struct(
            at.alias("at"),
            F.lit(length).alias("length"),
            fingerprint(at, length).alias("fingerprint"),
            F.array_join(F.slice("words", at + 1, F.lit(length)), " ").alias("passage"),
        ),
    )


NO_PASSAGES = "array<struct<at:int,length:int,fingerprint:bigint,passage:string>>"


def item_passages(items: DataFrame) -> DataFrame:
    """One row per distinct passage of the items: fingerprint, passage, length and the sorted ids of its items.

    An item of fewer than PASSAGE words is one passage.
    """
    length = F.least(F.size(words(F.col("text"))), F.lit(PASSAGE)).alias("own_length")
    items = items.select("item_id", "text", length).where("own_length > 0")
    lengths = [row["own_length"] for row in items.select("own_length").distinct().collect()]
    own = F.array().cast(NO_PASSAGES)
    for n in lengths:
        own = F.when(F.col("own_length") == n, passages(n, _starts(n))).otherwise(own)
    rows = with_grams(items, lengths)
    found = rows.select("item_id", F.explode(own).alias("p")).select("item_id", "p.*")
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    return found.groupBy("fingerprint", "passage", "length").agg(ids)


def _place(fingerprint: Column, slots: int) -> tuple[Column, Column]:
    """Slot and bit of a fingerprint in a table of ``slots`` numbers."""
    return F.pmod(fingerprint, F.lit(slots)).cast("int"), F.pmod(F.shiftright(fingerprint, 32), F.lit(64)).cast("int")


def known_fingerprints(known: DataFrame, slots: int) -> Column:
    """A bit for every fingerprint of ``known``, in an array of ``slots`` numbers."""
    slot, bit = _place(F.col("fingerprint"), slots)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits")
    numbers = [0] * slots
    for row in known.groupBy(slot.alias("slot")).agg(bits).collect():
        numbers[row["slot"]] = row["bits"]
    return constant_array(numbers)


def possible_passages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Number every row of ``docs`` and list the places whose fingerprint may be among the ``known`` ones."""
    found = known.groupBy("length").count().collect()
    lengths = sorted(row["length"] for row in found)
    slots = LEAST_SLOTS
    while slots < MOST_SLOTS and slots < sum(row["count"] for row in found):
        slots *= 2
    bits = known_fingerprints(known, slots)

    def is_known(hashed: Column) -> Column:
        slot, bit = _place(hashed, slots)
        return F.getbit(bits[slot], bit) == 1

    def around(length: int) -> Column:
        """Places of the passages whose fingerprint is a known gram."""
        grams = F.transform(_grams(length), lambda hashed, at: F.when(is_known(hashed), at))
        first = lambda at: F.greatest(at - max(0, length - GRAM), F.lit(0))
        near = lambda at: F.sequence(first(at), F.least(at, F.col("n_words") - length))
        starts = F.array_distinct(F.flatten(F.transform(F.array_compact(grams), near)))
        return F.filter(_if_long_enough(length, starts), lambda at: is_known(fingerprint(at, length)))

    return with_grams(docs.select("doc_id", "text"), lengths).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_words",
        F.concat(F.array().cast(NO_PASSAGES), *[passages(n, around(n)) for n in lengths]).alias("places"),
    )


def covered_words(places: Column) -> Column:
    """Number of words inside any of the places, which are sorted structs of at and length."""

    def add(total: Column, place: Column) -> Column:
        end = F.greatest(total["end"], place["at"] + place["length"])
        return F.struct((total["n"] + end - F.greatest(total["end"], place["at"])).alias("n"), end.alias("end"))

    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda total: total["n"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_hit, items and contaminated for every row of ``docs``.

    ``docs`` needs doc_id and text, ``items`` needs item_id and text; other
    columns are ignored.  ``n_hit`` counts the words inside passages that some
    item has too, ``items`` holds the ids of those items as sorted text.  A null
    or empty text has no words, and an item without words matches nothing.
    Repeated rows are looked at one by one, items that share an id count once,
    and an item with a null id marks words but is not listed.
    """
    known = item_passages(items).withColumn("group", F.md5(F.array_join("items", ",").cast("binary")))
    known = written(known, "benchmark-passages")
    rows = written(possible_passages(docs, known), "document-passages")
    places = rows.select("row", F.explode("places").alias("p")).select("row", "p.*")
    hits = places.join(known.drop("items", "length"), ["fingerprint", "passage"]).groupBy("row")
    hits = hits.agg(
        covered_words(F.array_sort(F.collect_set(F.struct("at", "length")))).cast("bigint").alias("n_hit"),
        F.array_sort(F.collect_set("group")).alias("groups"),
    )
    hits = written(hits, "benchmark-hits")
    # Documents that share passages share the list of items, which is put together once.
    groups = known.groupBy("group").agg(F.first("items").alias("items"))
    lists = hits.select("groups").distinct().select("groups", F.explode("groups").alias("group")).join(groups, "group")
    lists = lists.groupBy("groups").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    found = hits.join(lists, "groups").select("row", "n_hit", "items")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
