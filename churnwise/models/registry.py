"""Trained models under lasting names."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from churnwise.models.training import ModelNotFoundError
from churnwise.sources.files import read_current_version, write_new_version
from churnwise.sources.local import small_frame

_ENTRY = "folder STRING, inputs STRING"


def _entry(spark: SparkSession, root: str):
    entries = read_current_version(spark, f"{root}/entries", T.StructType.fromDDL(_ENTRY))
    return entries.first() if entries is not None else None


def current_models(spark: SparkSession, root: str) -> str:
    """Folder of the newest models registered at ``root``."""
    entry = _entry(spark, root)
    if entry is None:
        raise ModelNotFoundError(f"no models are registered at {root}")
    return entry.folder


def models_for(spark: SparkSession, root: str, inputs: str, train: Callable[[str], None]) -> str:
    """Folder of the models at ``root`` for inputs with the digest ``inputs``.

    If the newest were trained on others, ``train`` fills a new folder, which becomes current only when
    it is complete. Earlier ones stay for those who still read them.
    """
    entry = _entry(spark, root)
    if entry is not None and entry.inputs == inputs:
        return entry.folder
    folder = f"{root}/models-{uuid.uuid4().hex}"
    train(folder)
    write_new_version(spark, small_frame(spark, [(folder, inputs)], _ENTRY), f"{root}/entries")
    return folder
