"""SQL text fragments for the SQL statements kept beside each job.

Each job whose result can be stated in SQL carries a DuckDB query over the
three tables (registered as views named ``payment_txns``, ``customers`` and
``products``).  The tests run both and compare.  These helpers spell the
shared conventions once: status matching, exact money sums and the exact
half-away-from-zero rounding of quotients used by the Spark side.
"""

from __future__ import annotations

from ledgerlens.functions.status import WHITE_SPACE

WHITE_SPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def status_key_sql(col: str = "status") -> str:
    return f"lower(trim({col}, {WHITE_SPACE_SQL}))"


def completed_sql(col: str = "status") -> str:
    return f"{status_key_sql(col)} = 'completed'"


def canonical_status_sql(col: str = "status") -> str:
    key = status_key_sql(col)
    return (f"CASE {key} WHEN 'completed' THEN 'Completed' WHEN 'refunded' THEN 'Refunded' "
            f"WHEN 'failed' THEN 'Failed' WHEN 'pending' THEN 'Pending' ELSE {col} END")


def money_sql(expr: str) -> str:
    return f"({expr})::DECIMAL(38,10)"


def money_sum_sql(expr: str) -> str:
    return f"sum({money_sql(expr)})"


def round_money_sql(expr: str, places: int = 2) -> str:
    return f"round({money_sql(expr)}, {places})::DOUBLE"


def rounded_quotient_sql(num: str, den: str, places: int = 2, times: int = 1) -> str:
    factor = 10 ** places
    n = f"(abs({money_sql(num)}) * 10000000000)::HUGEINT"
    d = f"(abs({money_sql(den)}) * 10000000000)::HUGEINT"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"sign({money_sql(num)}) * sign({money_sql(den)}) * "
            f"((2 * {factor * times} * {n} + {d}) // (2 * {d}))::DOUBLE / {factor}.0 END)")


def seeded_bits_sql(seed: int, salt: str, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:{salt}:' || {key}), 1, 13))::BIGINT"


def rint_sql(expr: str, places: int = 2) -> str:
    """Binary half-to-even rounding: scale, round to the nearest even integer, unscale."""
    factor = float(10 ** places)
    r = f"(({expr}) * {factor})"
    return (f"((CASE WHEN {r} - floor({r}) > 0.5 THEN floor({r}) + 1 "
            f"WHEN {r} - floor({r}) < 0.5 THEN floor({r}) "
            f"WHEN floor({r}) % 2 = 0 THEN floor({r}) ELSE floor({r}) + 1 END) / {factor})")
