"""Text helpers for the plain-SQL statements that state what a job returns.

Each job that can be written as one SQL statement over the raw tables keeps
that statement beside its code; the test suite runs it on DuckDB and compares
the result with the Spark job.  These helpers spell the shared formulas once.
"""

from __future__ import annotations

from collections.abc import Mapping


def r2(expr: str) -> str:
    """Two-decimal rounding, half to even on ``x * 100``, ``-0.0`` to ``0.0``."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def exact_mean(col: str) -> str:
    """Mean of non-null values from an exact decimal sum; null without values."""
    return (
        f"(CASE WHEN COUNT({col}) = 0 THEN NULL "
        f"ELSE CAST(SUM(CAST({col} AS DECIMAL(28,6))) AS DOUBLE) / COUNT({col}) END)"
    )


def rate(flag: str = "in_alfabetizado") -> str:
    """Rounded percentage of a 0/1 flag over the group's rows."""
    return r2(f"CAST(SUM({flag}) AS DOUBLE) / COUNT(*) * 100")


def measures(flag: str = "in_alfabetizado", score: str = "vl_proficiencia_lp") -> str:
    """The three literacy measures of a grouped SELECT."""
    return (
        f"{rate(flag)} AS taxa_real_calculada, "
        f"{r2(exact_mean(score))} AS media_proficiencia_lp, "
        f"CAST(COUNT(*) AS BIGINT) AS total_alunos_avaliados"
    )


def share(part: str, whole: str) -> str:
    """``round2(100 * part / whole)``, null when ``whole`` is 0."""
    return r2(f"CASE WHEN ({whole}) = 0 THEN NULL ELSE 100.0 * ({part}) / ({whole}) END")


def with_ctes(ctes: Mapping[str, str], body: str) -> str:
    """``WITH name AS (...), ... body``."""
    parts = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body.strip()}\n"
