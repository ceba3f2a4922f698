"""Save and load fitted models, so that later batch and streaming jobs apply exactly the same model.

A model is stored as NumPy arrays in a directory. Nothing is pickled, so loading a model cannot execute code.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tillwatch.sources.files import Location


def save_arrays(
    spark: SparkSession, model_dir: str, kind: str, **arrays: ArrayLike
) -> None:
    """Atomically write the arrays to a new directory. Raise ``FileExistsError`` if it already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    if not Location(spark, model_dir).create_once(
        lambda staging_dir: (staging_dir / f"{kind}.npz").write(buffer.getvalue())
    ):
        raise FileExistsError(
            f"{model_dir} exists. Save the {kind} model to a new folder."
        )


def load_arrays(spark: SparkSession, model_dir: str, kind: str) -> dict:
    """Load a saved model's arrays, keyed by name. Zero-dimensional arrays are returned as Python scalars."""
    model_file = Location(spark, model_dir) / f"{kind}.npz"
    if not model_file.exists():
        raise FileNotFoundError(f"{model_dir} holds no {kind} model.")
    with np.load(io.BytesIO(model_file.read()), allow_pickle=False) as arrays:
        return {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
