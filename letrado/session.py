"""Session settings and where the lake lives.

The lake root is read from the session: ``spark.letrado.lake.root`` when it is set,
otherwise a ``letrado`` folder under the cluster's shared ``spark.checkpoint.dir``.
Jobs that start from a folder of raw tables keep their outputs under a
sub-folder named after that source, so two sources never mix.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.letrado.lake.root"
BROADCAST_ROWS_CONF = "spark.letrado.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Settings a job session should carry; sized for local tests, overridable.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A message that names a field twice is read by its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "letrado", **conf: str) -> SparkSession:
    """Return a session with the lake's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    try:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext expose only the session conf.
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value.rstrip("/") if value else None


def lake_base(spark: SparkSession) -> str:
    """Base folder of the lake, from ``spark.letrado.lake.root`` or the checkpoint folder."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder for the lake"
        )
    return f"{shared}/letrado"


def source_slug(source_dir: str) -> str:
    """A stable folder name for a source folder: its last parts plus a short hash."""
    clean = source_dir.rstrip("/")
    tail = "_".join(clean.split("/")[-2:])
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", tail)[-60:]
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


# Version of the stored layout; a change of stored schemas gets a new folder.
LAYOUT_VERSION = "v1"


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Lake folder for the outputs of jobs that read the raw tables in ``source_dir``."""
    return f"{lake_base(spark)}/{LAYOUT_VERSION}/{source_slug(source_dir)}"


def broadcast_row_limit(spark: SparkSession) -> int:
    """Most rows a join side may hold and still be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
