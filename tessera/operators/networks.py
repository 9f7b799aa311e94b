"""Finds the network that an internet address belongs to, among networks that lie within each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def address_number(address: Column | str) -> Column:
    """The 32-bit value of four dot-separated decimal numbers from 0 to 255; null for any other text."""
    c = F.col(address) if isinstance(address, str) else address
    parts = [F.split(c, "\\.").getItem(k).try_cast("long") for k in range(4)]
    in_range = F.greatest(*parts) <= 255
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(c.rlike("\\A[0-9]{1,3}(\\.[0-9]{1,3}){3}\\z") & in_range, value)


def leading_bits(number: Column, bits: Column) -> Column:
    """The first ``bits`` of 32 bits, as a number."""
    return F.floor(number / F.pow(F.lit(2.0), 32 - bits)).cast("long")


def with_network(addresses: DataFrame, networks: DataFrame, address_col: str = "ip", out_col: str = "network") -> DataFrame:
    """``addresses`` (distinct ones) plus the id of the longest network that each lies in, null if there is none.

    ``networks`` holds ``id``, ``address`` and ``bits``, the number of leading bits that its
    addresses share.  Of equal networks the smallest id counts.  An address is looked
    up once for each length in use, by equal leading bits.
    """
    known = (networks.select("id", "bits", leading_bits(address_number("address"), F.col("bits")).alias("prefix"))
             .where("prefix IS NOT NULL").groupBy("bits", "prefix").agg(F.min("id").alias("id")))
    lengths = sorted(r.bits for r in known.select("bits").distinct().collect())  # at most 33
    tries = addresses.select(address_col, address_number(address_col).alias("_number"), F.explode(
        F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("bits")).where("_number IS NOT NULL")
    found = (tries.withColumn("prefix", leading_bits(F.col("_number"), F.col("bits"))).join(known, ["bits", "prefix"])
             .groupBy(address_col).agg(F.max_by("id", "bits").alias(out_col)))
    return addresses.join(found, address_col, "left")
