"""Decimal rounding of doubles by their exact binary value.

Spark's ``round``/``bround`` round the shortest decimal text of a double, so 0.575 (stored as
0.57499999999999995559...) is treated as a tie. The stored percentages round the exact
value with ties to even, as Python's ``round`` does: 23/4000 as a percent gives 0.57 and
1/32 gives 3.12.

``bround`` (ties to even on the shortest text) already agrees with that unless the shortest
text is itself a midpoint between two candidates (it ends in 5 just after the kept places)
while the exact value is not. Only then does the exact value decide: x * 10**(places + 1) is
computed without error as a sum of two doubles (Dekker's product, with a Veltkamp split of
x) and compared with the midpoint's digits, which picks the candidate below or above.

The steps are separate projections over named intermediate columns: Catalyst keeps a
projection whose non-trivial results are used twice, so no intermediate value is copied
into the generated code more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT = "134217729D"  # 2**27 + 1, splits a double into two 26-bit halves


def add_round_exact(df: DataFrame, columns: dict[str, str], places: int) -> DataFrame:
    """Add each ``target: source`` of ``columns``: the double column ``source`` rounded to
    ``places`` decimals (0 to 6) by its exact value, ties to even, equal to Python's
    ``round(x, places)``. Nulls stay null; NaN and infinities are returned unchanged; a zero
    result keeps the sign of x. All columns share the same six projections."""
    if not 0 <= places <= 6:
        raise ValueError("places must be between 0 and 6")
    c = 10 ** (places + 1)  # fits in 26 bits, so its own split is exact
    steps: list[dict[str, str]] = [{} for _ in range(6)]
    for target, source in columns.items():
        x, t = f"`{source}`", f"_r_{target}"
        steps[0].update({
            f"{t}_text": f"try_cast({x} AS DECIMAL(38,18))",
            f"{t}_prod": f"{x} * {c}.0D",
            f"{t}_scaled": f"{x} * {_SPLIT}",
        })
        steps[1].update({
            f"{t}_high": f"{t}_scaled - ({t}_scaled - {x})",
            f"{t}_digits": f"{t}_text * {c}",
        })
        steps[2].update({
            f"{t}_error": f"(({t}_high * {c}.0D) - {t}_prod) + (({x} - {t}_high) * {c}.0D)",
            f"{t}_mid": f"{t}_text IS NOT NULL AND abs({x}) < 1e8D AND {t}_digits = floor({t}_digits) "
                        f"AND pmod(abs({t}_digits), 10) = 5",
            f"{t}_target": f"CAST({t}_digits AS DOUBLE)",
        })
        steps[3][f"{t}_side"] = (
            f"CASE WHEN NOT {t}_mid THEN 0 WHEN {t}_prod > {t}_target THEN 1 "
            f"WHEN {t}_prod < {t}_target THEN -1 ELSE CAST(sign({t}_error) AS INT) END"
        )
        steps[4][f"{t}_value"] = (
            f"CASE WHEN {t}_side > 0 THEN CAST({t}_text + CAST(5 AS DECIMAL(38,0)) / {c} AS DOUBLE) "
            f"WHEN {t}_side < 0 THEN CAST({t}_text - CAST(5 AS DECIMAL(38,0)) / {c} AS DOUBLE) "
            f"ELSE bround({x}, {places}) END"
        )
        steps[5][target] = (
            f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {t}_value = 0 THEN {x} * 0.0D "
            f"ELSE {t}_value END"
        )
    temps = [name for step in steps[:5] for name in step]
    for step in steps:
        df = df.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return df.drop(*temps)


def percent(k: Column, n: Column) -> Column:
    """(k / n) * 100 as a double, null when n is 0 or null (never an error or infinity)."""
    return F.when(n > 0, (k / n) * F.lit(100.0))
