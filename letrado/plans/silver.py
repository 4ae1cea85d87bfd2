"""Silver: cleaned, decoded and deduplicated tables, and pupils joined to official figures."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import decode_codes
from letrado.operators.columns import cast_columns, lowercase_columns, rename_columns, select_renamed
from letrado.operators.dedup import dedup_rows
from letrado.operators.filters import exclude_value, keep_equal
from letrado.operators.joins import checked_left_join, fanout_report, guard_left_join
from letrado.plans.bronze import land_years
from letrado.plans.lake import Lake, report
from letrado.sources.sinks import observed_counts, write_year_partitions
from letrado.sources.tables import raw_table, scan_years

JOIN_KEYS = ("ano", "id_municipio", "rede")


def _without_year(df: DataFrame) -> DataFrame:
    return df.drop("year") if "year" in df.columns else df


def standardise_students(bronze: DataFrame) -> DataFrame:
    """Standard names, lower-case columns and network labels (no rows removed)."""
    df = rename_columns(_without_year(bronze), config.PUPIL_RENAMES)
    df = lowercase_columns(df)
    return df.withColumn("rede", decode_codes("rede", config.PUPIL_NETWORKS))


def clean_students(bronze: DataFrame, steps: dict[str, Observation] | None = None, flag_required: bool = True) -> DataFrame:
    """Pupils of public and federal schools who sat the test, one copy per row.

    Private schools are dropped (an unknown network stays), absent pupils are
    dropped, the literacy flag becomes bigint -- a present pupil without one
    fails the job if ``flag_required`` -- and rows equal in every column are kept once.  With
    ``steps``, the rows left after each step are observed while the plan runs.
    """
    df = standardise_students(bronze)
    df = exclude_value(df, "rede", config.PRIVATE_NETWORK)
    if steps is not None:
        steps["not_private"] = Observation("not_private")
        df = df.observe(steps["not_private"], F.count(F.lit(1)).alias("rows"))
    df = keep_equal(df, "in_presenca_lp", 1)
    if steps is not None:
        steps["present"] = Observation("present")
        df = df.observe(steps["present"], F.count(F.lit(1)).alias("rows"))
    df = cast_columns(df, {"in_alfabetizado": "bigint"}, required=["in_alfabetizado"] if flag_required else [])
    df = dedup_rows(df)
    if steps is not None:
        steps["distinct"] = Observation("distinct")
        df = df.observe(steps["distinct"], F.count(F.lit(1)).alias("rows"))
    return df


def clean_official(bronze: DataFrame, steps: dict[str, Observation] | None = None) -> DataFrame:
    """Official results: invalid network 0 dropped (null kept), codes to labels, deduplicated."""
    df = exclude_value(_without_year(bronze), "rede", config.INVALID_OFFICIAL_NETWORK)
    df = df.withColumn("rede", decode_codes("rede", config.OFFICIAL_NETWORKS))
    return _observed_dedup(df, steps)


def clean_targets(bronze: DataFrame, float_columns: Sequence[str] = ("meta_alfabetizacao_2030",), steps: dict[str, Observation] | None = None) -> DataFrame:
    """Targets: the listed columns become double; labels kept as given; deduplicated."""
    df = _without_year(bronze)
    present = {c: "double" for c in float_columns if c in df.columns}
    if present:
        df = cast_columns(df, present)
    return _observed_dedup(df, steps)


def _observed_dedup(df: DataFrame, steps: dict[str, Observation] | None) -> DataFrame:
    if steps is None:
        return dedup_rows(df)
    steps["before"] = Observation("before_dedup")
    steps["after"] = Observation("after_dedup")
    counted = df.observe(steps["before"], F.count(F.lit(1)).alias("rows"))
    return dedup_rows(counted).observe(steps["after"], F.count(F.lit(1)).alias("rows"))


def municipal_figures(municipio: DataFrame) -> DataFrame:
    """Join keys and the two official figures attached to pupils."""
    return select_renamed(municipio, JOIN_KEYS, config.MUNICIPAL_FIGURES)


def integrate(alunos: DataFrame, municipio: DataFrame) -> DataFrame:
    """Every pupil row with its municipality's official rate and mean score.

    Keys match null to null.  The row count must not change: if some pupil row
    would match two official rows the job stops here, before anything is
    written, reporting expected and actual counts.
    """
    return checked_left_join(alunos, municipal_figures(municipio), JOIN_KEYS)


def guard_integration(alunos: DataFrame, municipio: DataFrame) -> int:
    """Fail as :func:`integrate` would if attaching official figures multiplied pupil rows.

    Returns the number of official rows.  Jobs that aggregate pupils attach the
    official figures after aggregating, but must refuse the same inputs.
    """
    return guard_left_join(alunos, municipal_figures(municipio), JOIN_KEYS)


def integration_report(alunos: DataFrame, municipio: DataFrame) -> DataFrame:
    """Expected and actual rows of the integration join, without failing."""
    return fanout_report(alunos, municipal_figures(municipio), JOIN_KEYS)


class SilverTables:
    """The six cleaned tables as lazy plans; a table's plan is built on first use."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    @property
    def alunos(self) -> DataFrame:
        return self._get("alunos")

    @property
    def uf(self) -> DataFrame:
        return self._get("uf")

    @property
    def municipio(self) -> DataFrame:
        return self._get("municipio")

    @property
    def meta_municipio(self) -> DataFrame:
        return self._get("meta_alfabetizacao_municipio")

    @property
    def meta_uf(self) -> DataFrame:
        return self._get("meta_alfabetizacao_uf")

    @property
    def meta_brasil(self) -> DataFrame:
        return self._get("meta_alfabetizacao_brasil")


def landed(spark: SparkSession, source_dir: str, name: str, years: Sequence[int] = config.YEARS) -> DataFrame:
    """A raw table restricted to the listed years, as bronze holds it, without ``year``."""
    return land_years(raw_table(spark, source_dir, name), config.RAW_YEAR_COLUMNS[name], years).drop("year")


def silver_tables(spark: SparkSession, source_dir: str, years: Sequence[int] = config.YEARS) -> SilverTables:
    """Lazy cleaned tables built straight from the raw tables of ``source_dir``."""
    return SilverTables(
        {
            "alunos": lambda: clean_students(landed(spark, source_dir, "alunos", years)),
            "uf": lambda: clean_official(landed(spark, source_dir, "uf", years)),
            "municipio": lambda: clean_official(landed(spark, source_dir, "municipio", years)),
            "meta_alfabetizacao_municipio": lambda: clean_targets(landed(spark, source_dir, "meta_alfabetizacao_municipio", years)),
            "meta_alfabetizacao_uf": lambda: clean_targets(landed(spark, source_dir, "meta_alfabetizacao_uf", years), float_columns=()),
            "meta_alfabetizacao_brasil": lambda: clean_targets(landed(spark, source_dir, "meta_alfabetizacao_brasil", years)),
        }
    )


def verified_students(spark: SparkSession, source_dir: str, years: Sequence[int] = config.YEARS) -> DataFrame:
    """Cleaned pupils, after checking that the integration join would keep their count.

    Every pupil column of the integrated table, row for row, without joining
    the official figures to each pupil: jobs that need no official figure read
    these instead.
    """
    s = silver_tables(spark, source_dir, years)
    guard_integration(s.alunos, s.municipio)
    return s.alunos


def integrated(spark: SparkSession, source_dir: str, years: Sequence[int] = config.YEARS) -> DataFrame:
    """The integrated pupil table built from the raw tables (fan-out checked)."""
    s = silver_tables(spark, source_dir, years)
    return integrate(s.alunos, s.municipio)


def store(df: DataFrame, lake: Lake, name: str, years: Sequence[int] = config.YEARS) -> DataFrame:
    """Write a silver table partitioned by year from ``ano`` and read it back."""
    path = lake.path("silver", name)
    counts = write_year_partitions(df, path, "ano", years)
    for year, n in sorted(counts.items()):
        report("silver %s year=%s rows=%s", name, year, n)
    return scan_years(df.sparkSession, path, years, schema=df.schema).select(*df.columns)


def _report_steps(name: str, steps: dict[str, Observation]) -> None:
    rows = {step: observed_counts(obs).get("rows") for step, obs in steps.items()}
    for step, n in rows.items():
        report("silver %s %s rows=%s", name, step, n)
    # Without any row left Spark may observe nothing, and nothing was repeated.
    for first, last in (("before", "after"), ("present", "distinct")):
        if rows.get(first) is not None and rows.get(last) is not None:
            report("silver %s repeated rows removed=%s", name, rows[first] - rows[last])


def _silver_job(spark: SparkSession, source_dir: str, name: str, clean) -> DataFrame:
    steps: dict[str, Observation] = {}
    df = clean(landed(spark, source_dir, name), steps)
    out = store(df, Lake.for_source(spark, source_dir), name)
    _report_steps(name, steps)
    return out


def silver_alunos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned pupils (``silver/alunos``)."""
    return _silver_job(spark, source_dir, "alunos", lambda df, st: clean_students(df, st))


def silver_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned official state results (``silver/uf``)."""
    return _silver_job(spark, source_dir, "uf", lambda df, st: clean_official(df, st))


def silver_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned official municipal results (``silver/municipio``)."""
    return _silver_job(spark, source_dir, "municipio", lambda df, st: clean_official(df, st))


def silver_meta_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned municipal targets (``silver/meta_alfabetizacao_municipio``)."""
    return _silver_job(spark, source_dir, "meta_alfabetizacao_municipio", lambda df, st: clean_targets(df, steps=st))


def silver_meta_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned state targets (``silver/meta_alfabetizacao_uf``)."""
    return _silver_job(spark, source_dir, "meta_alfabetizacao_uf", lambda df, st: clean_targets(df, (), st))


def silver_meta_brasil(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned national targets (``silver/meta_alfabetizacao_brasil``)."""
    return _silver_job(spark, source_dir, "meta_alfabetizacao_brasil", lambda df, st: clean_targets(df, steps=st))


def silver_integrado(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pupils with official municipal figures (``silver/integrado``); fails on a fan-out."""
    s = silver_tables(spark, source_dir)
    df = integrate(s.alunos, s.municipio)
    out = store(df, Lake.for_source(spark, source_dir), "integrado")
    report("silver integrado columns=%s", len(out.columns))
    return out


def integration_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether attaching official figures would change the pupil row count."""
    s = silver_tables(spark, source_dir)
    return integration_report(s.alunos, s.municipio)


def cleaning_funnel(spark: SparkSession, source_dir: str, years: Sequence[int] = config.YEARS) -> DataFrame:
    """Pupil rows left after each landing and cleaning step, up to the integrated table.

    Steps one to four are conditional counts in a single pass over the raw table, the last two
    a count of the distinct rows among those.
    """
    raw = raw_table(spark, source_dir, "alunos")
    in_years = F.col("NU_ANO_AVALIACAO").isin(list(years))
    label = decode_codes("TP_DEPENDENCIA", config.PUPIL_NETWORKS)
    not_private = in_years & ~label.eqNullSafe(F.lit(config.PRIVATE_NETWORK))
    present = not_private & (F.col("IN_PRESENCA_LP") == 1)
    steps = {"raw": F.lit(True), "bronze": in_years, "not_private": not_private, "present": present}
    s = silver_tables(spark, source_dir, years)
    # The integration keeps the pupil count once its guard passes (it raises
    # otherwise), so the integrated rows are counted without the join.
    guard_integration(s.alunos, s.municipio)
    early = _as_steps(raw, 1, steps)
    return early.unionByName(_as_steps(s.alunos, 5, {"distinct": F.lit(True), "integrated": F.lit(True)}))


def _as_steps(df: DataFrame, first: int, conditions: dict[str, Column]) -> DataFrame:
    # One aggregate of the table, turned into a row per condition.
    counts = df.agg(*[F.count_if(met).alias(step) for step, met in conditions.items()])
    rows = [part for number, step in enumerate(conditions, first) for part in (F.lit(number), F.lit(step), F.col(step))]
    return counts.select(F.stack(F.lit(len(conditions)), *rows).alias("step_no", "step", "rows"))


# What the cleaning jobs return, as statements over the raw tables.
_LEVELS_SQL = ", ".join(f"proporcao_aluno_nivel_{i}" for i in range(9))
_TARGETS_SQL = ", ".join(f"meta_alfabetizacao_{y}" for y in range(2024, 2030))

SILVER_ALUNOS_SQL = """
SELECT DISTINCT
  ID_ALUNO AS id_aluno, NU_ANO_AVALIACAO AS ano, SG_UF AS sigla_uf,
  CO_MUNICIPIO AS id_municipio, ID_ESCOLA AS id_escola,
  CASE TP_DEPENDENCIA WHEN 1 THEN 'Federal' WHEN 2 THEN 'Estadual'
       WHEN 3 THEN 'Municipal' WHEN 4 THEN 'Privada' END AS rede,
  TP_LOCALIZACAO AS tp_localizacao, TP_SERIE AS serie, IN_PRESENCA_LP AS in_presenca_lp,
  IN_PREENCHIMENTO_LP AS in_preenchimento_lp, VL_PROFICIENCIA_LP AS vl_proficiencia_lp,
  CAST(trunc(IN_ALFABETIZADO) AS BIGINT) AS in_alfabetizado,
  PESO_ALUNO_LP AS peso_aluno_lp, TX_RESP_LP AS tx_resp_lp
FROM alunos
WHERE NU_ANO_AVALIACAO IN (2023, 2024)
  AND TP_DEPENDENCIA IS DISTINCT FROM 4
  AND IN_PRESENCA_LP = 1
"""

_OFFICIAL_LABEL_SQL = "CASE rede WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' WHEN 5 THEN 'Pública' END AS rede"

SILVER_UF_SQL = f"""
SELECT DISTINCT ano, sigla_uf, {_OFFICIAL_LABEL_SQL}, taxa_alfabetizacao, media_portugues, {_LEVELS_SQL}
FROM uf WHERE ano IN (2023, 2024) AND rede IS DISTINCT FROM 0
"""

SILVER_MUNICIPIO_SQL = f"""
SELECT DISTINCT ano, sigla_uf, id_municipio, {_OFFICIAL_LABEL_SQL}, taxa_alfabetizacao, media_portugues, {_LEVELS_SQL}
FROM municipio WHERE ano IN (2023, 2024) AND rede IS DISTINCT FROM 0
"""

SILVER_META_MUNICIPIO_SQL = f"""
SELECT DISTINCT ano, sigla_uf, id_municipio, rede, {_TARGETS_SQL},
  CAST(meta_alfabetizacao_2030 AS DOUBLE) AS meta_alfabetizacao_2030
FROM meta_alfabetizacao_municipio WHERE ano IN (2023, 2024)
"""

SILVER_META_UF_SQL = f"""
SELECT DISTINCT ano, sigla_uf, rede, {_TARGETS_SQL}, meta_alfabetizacao_2030
FROM meta_alfabetizacao_uf WHERE ano IN (2023, 2024)
"""

SILVER_META_BRASIL_SQL = f"""
SELECT DISTINCT ano, rede, {_TARGETS_SQL},
  CAST(meta_alfabetizacao_2030 AS DOUBLE) AS meta_alfabetizacao_2030
FROM meta_alfabetizacao_brasil WHERE ano IN (2023, 2024)
"""

INTEGRADO_SQL = f"""
SELECT a.*, m.taxa_alfabetizacao AS mun_taxa_alfabetizacao, m.media_portugues AS mun_media_portugues
FROM ({SILVER_ALUNOS_SQL}) a
LEFT JOIN ({SILVER_MUNICIPIO_SQL}) m
  ON a.ano IS NOT DISTINCT FROM m.ano
 AND a.id_municipio IS NOT DISTINCT FROM m.id_municipio
 AND a.rede IS NOT DISTINCT FROM m.rede
"""

INTEGRATION_FANOUT_SQL = f"""
SELECT CAST(e.n AS BIGINT) AS expected_rows, CAST(j.n AS BIGINT) AS actual_rows,
       CAST(j.n - e.n AS BIGINT) AS surplus, (j.n = e.n) AS passed
FROM (SELECT COUNT(*) AS n FROM ({SILVER_ALUNOS_SQL})) e,
     (SELECT COUNT(*) AS n FROM ({INTEGRADO_SQL})) j
"""

CLEANING_FUNNEL_SQL = f"""
SELECT * FROM (
  SELECT 1 AS step_no, 'raw' AS step, CAST(COUNT(*) AS BIGINT) AS rows FROM alunos
  UNION ALL SELECT 2, 'bronze', COUNT(*) FROM alunos WHERE NU_ANO_AVALIACAO IN (2023, 2024)
  UNION ALL SELECT 3, 'not_private', COUNT(*) FROM alunos
    WHERE NU_ANO_AVALIACAO IN (2023, 2024) AND TP_DEPENDENCIA IS DISTINCT FROM 4
  UNION ALL SELECT 4, 'present', COUNT(*) FROM alunos
    WHERE NU_ANO_AVALIACAO IN (2023, 2024) AND TP_DEPENDENCIA IS DISTINCT FROM 4 AND IN_PRESENCA_LP = 1
  UNION ALL SELECT 5, 'distinct', COUNT(*) FROM ({SILVER_ALUNOS_SQL})
  UNION ALL SELECT 6, 'integrated', COUNT(*) FROM ({INTEGRADO_SQL})
) ORDER BY step_no
"""
