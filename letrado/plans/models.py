"""Models over the municipal indicators: vulnerability clusters, a linear trend, 2030 scenarios."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import exact_mean, round2
from letrado.plans import gold

# The cluster features carry two decimals, so their sums are exact in this decimal.
_FEATURE_DECIMAL = "decimal(30,2)"
CLUSTER_FEATURES = ("taxa_real_calculada", "gap_meta_2024", "crescimento_anual_necessario")


def vulnerability_points(municipal: DataFrame, year: int = 2024, network: str = "Municipal") -> DataFrame:
    """Distinct (municipality, rate, gap, growth needed) of one year and network."""
    rows = municipal.where((F.col("ano") == year) & (F.col("rede") == network))
    for c in CLUSTER_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select("id_municipio", *CLUSTER_FEATURES).distinct()


def _nearest(centroids: list[tuple[float, ...]]) -> Column:
    def dist(c):
        return sum((F.col(f) - F.lit(v)) * (F.col(f) - F.lit(v)) for f, v in zip(CLUSTER_FEATURES, c))

    best = F.lit(0)
    best_d = dist(centroids[0])
    for i, c in enumerate(centroids[1:], start=1):
        d = dist(c)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best


def _means(assigned: DataFrame, k: int) -> dict[int, tuple[float, ...]]:
    # Exact decimal sums make the means independent of row order, so the
    # fixed-point test below compares like with like.
    agg = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f).cast(_FEATURE_DECIMAL)).alias(f) for f in CLUSTER_FEATURES]
    )
    out = {}
    for r in agg.collect():
        out[int(r["cluster"])] = tuple(float(Fraction(r[f]) / r["n"]) for f in CLUSTER_FEATURES)
    return out


def _farthest(assigned: DataFrame, centroids: list[tuple[float, ...]]) -> tuple[float, ...]:
    d = None
    for i, c in enumerate(centroids):
        di = sum((F.col(f) - F.lit(v)) * (F.col(f) - F.lit(v)) for f, v in zip(CLUSTER_FEATURES, c))
        d = F.when(F.col("cluster") == i, di) if d is None else d.when(F.col("cluster") == i, di)
    row = assigned.withColumn("_d", d).orderBy(F.col("_d").desc(), "id_municipio").select(*CLUSTER_FEATURES).first()
    return tuple(float(row[f]) for f in CLUSTER_FEATURES)


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """Lloyd's k-means run to an exact fixed point.

    Starts from Spark ML's k-means|| centres, then alternates assignment (a
    column expression over ``k`` literal centres) and exact means (one small
    aggregation) until the means no longer move, so every centre is the mean
    of its members and every point sits with its nearest centre.  Only the
    ``k`` centres ever reach the driver.  A cluster left empty is reseeded with
    the point farthest from its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = points.checkpoint()
    few = [tuple(map(float, r)) for r in points.select(*CLUSTER_FEATURES).distinct().limit(k).collect()]
    k = len(few)
    if k > 1:
        vec = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="_v").transform(points)
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50).fit(vec)
        centroids = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    else:
        # One distinct point is its own centre; without points any centre will do.
        centroids = few or [(0.0,) * len(CLUSTER_FEATURES)]
        k = 1
    while len(centroids) < k:
        centroids.append(centroids[-1])
    for _ in range(max_iter):
        assigned = points.withColumn("cluster", _nearest(centroids))
        means = _means(assigned, k)
        new = []
        for i in range(k):
            if i in means:
                new.append(means[i])
            else:
                new.append(_farthest(assigned, centroids) if few else centroids[i])
        if new == centroids:
            break
        centroids = new
    else:
        raise RuntimeError(f"the cluster centres still moved after {max_iter} rounds")
    assigned = points.withColumn("cluster", _nearest(centroids).cast("int"))
    lookup = F.create_map(*[x for i, c in enumerate(centroids) for x in (F.lit(i), F.array(*[F.lit(v) for v in c]))])
    centre = lookup[F.col("cluster")]
    return assigned.select(
        "id_municipio", *CLUSTER_FEATURES, "cluster",
        centre[0].alias("c1"), centre[1].alias("c2"), centre[2].alias("c3"),
    )


def cluster_municipal_vulnerability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four vulnerability clusters of 2024 municipal networks."""
    municipal = gold.gold_tables(spark, source_dir).indicadores_municipio
    return kmeans_fixed_point(vulnerability_points(municipal))


def trend_training_rows(evolution: DataFrame) -> DataFrame:
    """Distinct municipal networks with both years' rates."""
    return evolution.where(F.col("taxa_2023").isNotNull() & F.col("taxa_2024").isNotNull()).select(
        "id_municipio", "rede", "taxa_2023", "taxa_2024"
    ).distinct()


def fit_line(rows: DataFrame, x: str, y: str) -> tuple[float, float, int]:
    """Ordinary least squares ``y = a + b x`` from exact decimal sums; one small aggregate.

    With no spread in ``x`` the slope is 0 and the intercept is the mean of ``y``.
    """
    dx, dy = F.col(x).cast(_FEATURE_DECIMAL), F.col(y).cast(_FEATURE_DECIMAL)
    s = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(dx).alias("sx"), F.sum(dy).alias("sy"),
        F.sum(dx * dx).alias("sxx"), F.sum(dx * dy).alias("sxy"),
    ).first()
    n = int(s["n"])
    if n == 0:
        return 0.0, 0.0, 0
    sx, sy, sxx, sxy = (Fraction(s[c]) for c in ("sx", "sy", "sxx", "sxy"))
    num, den = n * sxy - sx * sy, n * sxx - sx * sx
    b = float(num) / float(den) if den != 0 else 0.0
    a = (float(sy) - b * float(sx)) / n
    return a, b, n


def predict_next_year(evolution: DataFrame) -> DataFrame:
    """Fit 2024 on 2023 over all municipal networks and predict 2025 from 2024."""
    rows = trend_training_rows(evolution)
    a, b, n = fit_line(rows, "taxa_2023", "taxa_2024")
    return rows.select(
        "id_municipio", "rede", "taxa_2023", "taxa_2024",
        (F.lit(a) + F.lit(b) * F.col("taxa_2024")).alias("previsao_2025"),
        F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(n).cast("bigint").alias("n"),
    )


def predict_rate_next_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear-trend 2025 rate per municipal network."""
    return predict_next_year(gold.gold_tables(spark, source_dir).evolucao_temporal)


# Policy scenarios: name, yearly gain in rate points, and whether the gain is
# added to the network's own 2023-2024 change instead of replacing it.
SCENARIOS = (
    ("tendencia", 0.0, True),
    ("tendencia_mais_2pp", 2.0, True),
    ("ganho_2pp", 2.0, False),
    ("ganho_5pp", 5.0, False),
)


def scenario_projections(municipal: DataFrame, evolution: DataFrame, year: int = 2024) -> DataFrame:
    """Projected 2030 rate of each municipal network under each scenario.

    A network with several 2030 targets is held against the highest.

    Scenarios are an array column exploded per row, so no table of scenarios
    is joined to the data.  Projections stay within 0 to 100.
    """
    base = municipal.where((F.col("ano") == year) & F.col("meta_mun_alf_2030").isNotNull()).select(
        "id_municipio", "rede", "taxa_real_calculada", "meta_mun_alf_2030"
    ).groupBy("id_municipio", "rede").agg(
        F.max("taxa_real_calculada").alias("taxa_real_calculada"), F.max("meta_mun_alf_2030").alias("meta_mun_alf_2030")
    )
    change = evolution.select("id_municipio", "rede", "variacao").where(F.col("variacao").isNotNull()).distinct()
    rows = base.join(change, ["id_municipio", "rede"], "left")
    years_left = float(config.TARGET_HORIZON - year)
    options = []
    for name, gain, on_trend in SCENARIOS:
        g = F.col("variacao") + F.lit(gain) if on_trend else F.lit(gain)
        options.append(F.struct(F.lit(name).alias("cenario"), g.cast("double").alias("ganho_anual")))
    out = rows.withColumn("s", F.explode(F.array(*options))).select("*", "s.cenario", "s.ganho_anual").drop("s")
    projected = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("taxa_real_calculada") + F.lit(years_left) * F.col("ganho_anual")))
    return out.withColumn("projecao_2030", round2(projected)).withColumn(
        "atinge_meta", (F.col("projecao_2030") >= F.col("meta_mun_alf_2030")).cast("int")
    )


def scenario_summary(projections: DataFrame) -> DataFrame:
    """Per scenario and network: municipalities, those reaching the 2030 target, and mean projection."""
    agg = projections.where(F.col("ganho_anual").isNotNull()).groupBy("cenario", "rede").agg(
        F.count(F.lit(1)).cast("bigint").alias("municipios"),
        F.sum("atinge_meta").cast("bigint").alias("atingem_meta"),
        exact_mean(F.sum(F.col("projecao_2030").cast(_FEATURE_DECIMAL)), F.count("projecao_2030")).alias("taxa_media_2030"),
    )
    return agg.withColumn("share_atingem", round2(F.lit(100.0) * F.col("atingem_meta") / F.col("municipios"))).withColumn(
        "taxa_media_2030", round2("taxa_media_2030")
    )


def policy_scenarios_2030(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many municipal networks reach their 2030 target under each policy scenario."""
    g = gold.gold_tables(spark, source_dir)
    return scenario_summary(scenario_projections(g.indicadores_municipio, g.evolucao_temporal))


# The linear trend and its predictions, as one statement over the raw tables.
def _trend_sql() -> str:
    from letrado.plans.gold import YEAR_COMPARISON_SQL

    return f"""
WITH r AS (
  SELECT DISTINCT id_municipio, rede, taxa_2023, taxa_2024 FROM ({YEAR_COMPARISON_SQL})
  WHERE taxa_2023 IS NOT NULL AND taxa_2024 IS NOT NULL),
s AS (
  SELECT COUNT(*) AS n, SUM(CAST(taxa_2023 AS DECIMAL(30,2))) AS sx, SUM(CAST(taxa_2024 AS DECIMAL(30,2))) AS sy,
    SUM(CAST(taxa_2023 AS DECIMAL(30,2)) * CAST(taxa_2023 AS DECIMAL(30,2))) AS sxx,
    SUM(CAST(taxa_2023 AS DECIMAL(30,2)) * CAST(taxa_2024 AS DECIMAL(30,2))) AS sxy
  FROM r),
c AS (
  SELECT n, sx, sy, CASE WHEN n * sxx - sx * sx = 0 THEN 0.0
    ELSE CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS b FROM s),
f AS (SELECT n, b, (CAST(sy AS DOUBLE) - b * CAST(sx AS DOUBLE)) / n AS a FROM c)
SELECT r.id_municipio, r.rede, r.taxa_2023, r.taxa_2024, f.a + f.b * r.taxa_2024 AS previsao_2025,
  f.a AS a, f.b AS b, CAST(f.n AS BIGINT) AS n
FROM r, f"""


TREND_SQL = _trend_sql()
