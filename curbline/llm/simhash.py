"""SimHash fingerprints and pigeonhole blocking keys, using only built-in SQL functions.

Bit ``i`` of a fingerprint is set if a majority of the feature hashes have bit ``i`` set. Counting
each bit separately would need one addition per bit per feature, so several counters are packed into
one long: batches of seven features are summed in 3-bit counters, then accumulated in 21-bit ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, xxhash64

BITS_PER_PART = 63

_NARROW, _WIDE = 3, 21
_FEATURES_PER_BATCH = 2**_NARROW - 1
_MAX_FEATURES = 2**_WIDE - 1
_NARROW_LANE_ONES = sum(1 << bit for bit in range(0, BITS_PER_PART, _NARROW))
_WIDE_LANE_ONES = sum(1 << bit for bit in range(0, BITS_PER_PART, _WIDE))


def compute_simhashes(
    df: DataFrame, keys: Sequence[str], part_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ``keys``, which must be unique, and the SimHash of its ``features`` array.

    Each name in ``part_cols`` becomes a 63-bit column. Rows without features are dropped. Rows with
    more than about two million features would overflow the counters and get the fingerprint 0.
    """
    count_sql = f"if(size(features) <= {_MAX_FEATURES}, size(features), 0)"
    offsets_sql = f"sequence(0, greatest({count_sql} - 1, 0), {_FEATURES_PER_BATCH})"
    explode_sql = f"explode(if(size(features) > 0, {offsets_sql}, NULL)) AS at"
    batches = df.selectExpr(*keys, "features", f"{count_sql} AS voters", explode_sql)
    indices = range(_FEATURES_PER_BATCH)
    hashes = (
        f"if(at + {i} < voters, xxhash64(get(features, at + {i})), 0) AS h{i}"
        for i in indices
    )
    narrow_counters = (
        " + ".join(
            _shift_and_mask_sql(_rehash_sql(f"h{i}", part), shift, _NARROW_LANE_ONES)
            for i in indices
        )
        + f" AS narrow_{part}_{shift}"
        for part in range(len(part_cols))
        for shift in range(_NARROW)
    )
    wide_counters = (
        expr(f"sum({_widen_counters_sql(part, bit)}) AS votes_{part}_{bit}")
        for part in range(len(part_cols))
        for bit in range(_WIDE)
    )
    return (
        batches.selectExpr(*keys, "voters", *hashes)
        .selectExpr(*keys, "voters", *narrow_counters)
        .groupBy(*keys, "voters")
        .agg(*wide_counters)
        # Bias each counter so its top bit is set exactly when its count exceeds half the features.
        .selectExpr(
            "*",
            f"({_MAX_FEATURES // 2} - voters div 2) * {_WIDE_LANE_ONES}L AS head_start",
        )
        .selectExpr(
            *keys,
            *(
                f"{_majority_vote_sql(part)} AS {name}"
                for part, name in enumerate(part_cols)
            ),
        )
    )


def block_keys(part_cols: Sequence[str], num_blocks: int) -> Column:
    """Return one key per bit block. A Hamming distance below ``num_blocks`` guarantees a shared key."""

    def hash_block(block: int) -> Column:
        block_mask = sum(
            1 << bit for bit in range(block, BITS_PER_PART * len(part_cols), num_blocks)
        )
        masks = (
            (block_mask >> BITS_PER_PART * part) % 2**BITS_PER_PART
            for part in range(len(part_cols))
        )
        return xxhash64(
            lit(block), *(col(p).bitwiseAND(m) for p, m in zip(part_cols, masks))
        )

    return array(*map(hash_block, range(num_blocks)))


def _shift_and_mask_sql(value: str, shift: int, mask: int) -> str:
    return f"(shiftright({value}, {shift}) & {mask}L)"


def _rehash_sql(value: str, part: int) -> str:
    return value if part == 0 else f"if({value} = 0, 0, xxhash64({value} ^ {part}L))"


def _widen_counters_sql(part: int, bit: int) -> str:
    shift = bit % _NARROW
    return _shift_and_mask_sql(
        f"narrow_{part}_{shift}", bit - shift, _FEATURES_PER_BATCH * _WIDE_LANE_ONES
    )


def _majority_vote_sql(part: int) -> str:
    return " | ".join(
        _shift_and_mask_sql(
            f"votes_{part}_{bit} + head_start", _WIDE - 1 - bit, _WIDE_LANE_ONES << bit
        )
        for bit in range(_WIDE)
    )
