"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Rows go to Python in batches of about this many bytes. Spark's own limit is 10,000
# rows, and a task holds a batch several times over, inside and outside the JVM's heap.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

# Settings every job in this package relies on: UTC session time zone (all
# instants are UTC), adaptive execution with skew-join splitting, and ANSI
# semantics (the try_* functions are used where bad input must become null).
# Constraint propagation is off: the JSON normalizations project many aliased
# expressions, and inferring constraints over them through joins costs far
# more planning time than the filters it could infer save.
#
# Collected JSON objects can repeat a key; the last value wins, as in most parsers.
#
# Generated methods above 8,000 bytes are never JIT-compiled by HotSpot, so a
# stage whose code grows past that runs without whole-stage code generation
# rather than as interpreted bytecode.
#
# Steps with over 40 columns, such as the normalization of list records, are left
# out of whole-stage code generation: their code would exceed Java's limit for one
# method, and the failed attempt takes seconds in each job.
DEFAULT_CONF = {
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the package's runtime SQL settings on an existing session and make
    the package importable by the session's Python workers."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path once per SparkContext,
    and bound the batches that its functions get unless the session already does.

    Pandas UDFs and grouped-map functions defined in the package are pickled
    by reference, so executors must be able to import it. This does what
    ``--py-files`` does: the package is zipped on the driver and Spark ships
    the archive to every executor (including ones that join later).
    """
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-pkg-"), "ledgerlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here. When the
    setting is unset (local sessions), a folder under the session's warehouse
    directory is used and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_ledgerlens_shared"
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written once in the shared folder and read back.

    Later steps then don't repeat the work, also after executors were lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
