"""Spark session helpers for the corpus operators: shipping code to workers and materializing intermediate tables."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import shoptally
from shoptally.session import configure, scratch_folder, shared_folder
from shoptally.sources.files import Folder

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RETRY_ON_MISMATCH = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)

_prepared_applications: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size for long texts."""
    if configure(spark).conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")
    package_dir = Path(shoptally.__file__).parent
    if (
        spark.sparkContext.applicationId in _prepared_applications
        or not package_dir.is_dir()
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, shared_folder(spark))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified_path}/{archive_name}")
    _prepared_applications.add(spark.sparkContext.applicationId)


def prepare_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Prepare the Python workers and select ``doc_id``, a non-null ``text`` and any extra expressions."""
    prepare_workers(documents.sparkSession)
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text", *extra_exprs
    )


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the texts in UTF-8 bytes, which operators use to choose their partition counts."""
    return texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def save(df: DataFrame, label: str, batch_dependent: bool = False) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared folder and read it back.

    The table survives executor loss, so Spark can clean up the upstream shuffle files immediately. Set
    ``batch_dependent`` if a row's shuffle partition depends on the rest of its batch: if a retried task then sees
    different batches, Spark reruns the entire downstream stage instead of mixing output from the two attempts.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    with _with_configs_enabled(
        spark, _SHUFFLE_CLEANUP, *(_RETRY_ON_MISMATCH if batch_dependent else ())
    ):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@contextmanager
def _with_configs_enabled(spark: SparkSession, *keys: str) -> Iterator[None]:
    disabled_keys = [key for key in keys if spark.conf.get(key) == "false"]
    for key in disabled_keys:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        for key in disabled_keys:
            spark.conf.set(key, "false")
