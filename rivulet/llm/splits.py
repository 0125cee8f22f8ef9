"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from, by CRC32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, most: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``most`` rows, the same ones for the same ids; all rows if there are no more."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(1 << 30)) < int(most / total * (1 << 30)))
