"""letrado: a Spark-native data lake for student literacy indicators.

Raw assessment microdata, official municipal and state results and literacy
targets land as year-partitioned Parquet (bronze), are cleaned, deduplicated and
joined (silver), and are published as literacy indicators per municipality,
state and school network (gold).  A stream of assessment events lands beside the
batch tables.  Every step is a lazy DataFrame plan executed by Spark.
"""

__version__ = "0.1.0"
