"""Distribute code and vocabulary files to executors, which do not share a local filesystem with the driver."""

import io
import os
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import SparkSession

from airshed.scratch import get_scratch_folder

MAX_VOCABULARY_BYTES = 64 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "airshed-sources.zip"
_SHIPPING_LOCK = threading.Lock()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed, and limit the Arrow batch size.

    Spark's default batch size suits narrow rows. Text batches are held in several off-heap copies, so a
    smaller size is used unless the session already configures one.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    with _SHIPPING_LOCK:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            buffer = io.BytesIO()
            archive_path = get_scratch_folder(spark) / _ARCHIVE_NAME
            with zipfile.ZipFile(buffer, "w") as archive:
                _add_sources(archive, resources.files("airshed"), "airshed")
            archive_path.write_bytes(buffer.getvalue())
            spark.sparkContext.addPyFile(str(archive_path))


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the vocabulary file `name` in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_vocabulary(path: Path | str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes allowed for a vocabulary"
        )
    return Path(path).read_bytes()


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
