"""A Bloom filter column expression for pre-filtering rows before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only seven bits of each byte are used, so that a byte can be read as an ASCII character.
_BYTES, _BITS_PER_BYTE, _HASHES = 2**17, 7, 3


def bloom_might_contain(value: Column, members_df: DataFrame) -> Column:
    """Check whether ``value`` might be in the single column of ``members_df``, with no false negatives.

    The filter has a fixed size, so adding members only raises the false positive rate.
    """
    positions_df = members_df.select(
        F.inline(F.array(*_get_bit_positions(F.col(members_df.columns[0]))))
    )
    bitmap = bytearray(_BYTES)
    for byte_index, bits in (
        positions_df.groupBy("byte").agg(F.expr("bit_or(shiftleft(1, bit))")).collect()
    ):
        bitmap[byte_index] = bits
    bitmap_col = F.lit(bytes(bitmap))

    def is_bit_set(pos: Column) -> Column:
        return (
            F.getbit(
                F.ascii(F.substring(bitmap_col, pos["byte"] + 1, 1).cast("string")),
                pos["bit"],
            )
            == 1
        )

    return F.forall(F.array(*_get_bit_positions(value)), is_bit_set)


def _get_bit_positions(value: Column) -> list[Column]:
    hashes = (F.hash(F.lit(seed), value) for seed in range(_HASHES))
    return [
        F.struct(
            F.pmod(h, F.lit(_BYTES)).alias("byte"),
            F.pmod(h, F.lit(_BITS_PER_BYTE)).alias("bit"),
        )
        for h in hashes
    ]
