"""Telling rows whose key may be in another table from those whose key is not, without moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits for each key, and the most there are in all: 8 MB, which every task can hold.
BITS_PER_KEY, MOST_BITS = 16, 1 << 26
#: Bits in one of Spark's bitmaps.
PAGE = 1 << 15


def split_by_membership(rows: DataFrame, others: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """rows in two parts: those whose values of on may be in others, and those whose values surely are not.

    A join with others then has to move the first part only. The bits that the keys of others hash to are broadcast. About
    one row in 16 of the rest gets into the first part by chance, more once others has over 4 million keys: the bitmap
    stays at its size, so a table with very many keys rules out little. Nulls count as values. Both tables need equal
    types in the columns on; others is read twice.
    """
    bits = min(MOST_BITS, max(PAGE, 1 << (BITS_PER_KEY * others.count()).bit_length()))
    place = F.pmod(F.xxhash64(*on), F.lit(bits))
    page, at = F.shiftright("_place", PAGE.bit_length() - 1), F.col("_place").bitwiseAND(F.lit(PAGE - 1))
    pages = others.select(place.alias("_place")).groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    placed = rows.select(F.struct("*").alias("_row"), place.alias("_place")).join(F.broadcast(pages), page == F.col("_page"), "left")
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return placed.where(found).select("_row.*"), placed.where(~found).select("_row.*")
