"""Spark session and the shared folder where jobs write their tables.

Jobs write intermediate layers (typed legs, fact, KPIs) as parquet tables in
the folder the cluster names in ``spark.checkpoint.dir``. Written tables cut
the lineage, so a lost executor costs one stage, not the whole pipeline, and
later reports read only the columns they need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "legwise", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC clock.

    Timestamps of the source are wall-clock values without zone; the session
    zone is fixed to UTC so that no conversion ever shifts them.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Source times are wall-clock values without zone. Minute arithmetic,
    formatting and day windows cast them through the session time zone, which
    must not have daylight-saving rules: the jobs run with the zone set to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session without the setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote client has no local context: the setting must be given.
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return conf_dir.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        jdir = sc._jsc.sc().getCheckpointDir()
        conf_dir = jdir.get() if jdir.isDefined() else None
    if conf_dir:
        if not sc._jsc.sc().getCheckpointDir().isDefined():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="legwise-ckpt-")
        sc.setCheckpointDir(local)
        spark.conf.set("spark.checkpoint.dir", local) if _settable(spark) else None
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _settable(spark: SparkSession) -> bool:
    try:
        return spark.conf.isModifiable("spark.checkpoint.dir")
    except Exception:
        return False


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A folder of its own for this run, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/legwise-{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
