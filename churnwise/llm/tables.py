"""Reading corpus tables and the text conventions that the operators share."""

from __future__ import annotations

import ctypes
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of the corpus folder `base`."""
    return spark.read.parquet(f"{base}/{table}.parquet").select(*columns)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenizer_dir(path: str | None = None) -> str:
    """`path`, or the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.environ["TOKENIZER_DIR"]


def remainder(column: str, divisor: int):
    """crc32 of the column's text form modulo `divisor`: a split that never changes with the data's order."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(divisor)


def others(columns: list[str], new: tuple[str, ...]) -> list[str]:
    """Those of `columns` that no column in `new` replaces; names are compared as Spark does, without regard to case."""
    replaced = {c.lower() for c in new}
    return [c for c in columns if c.lower() not in replaced]


def unused(name: str, columns: list[str]) -> str:
    """`name`, lengthened until none of `columns` bears it."""
    while others([name], tuple(columns)) == []:
        name += "_"
    return name


def evaluated_once(function):
    """A column function that Spark computes once for each row.

    Filters on the result of a deterministic function are moved below it, with a second call of their own.
    """
    return function.asNondeterministic()


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system. Workers live on, and the next task may need it elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory
    if trim:
        trim(0)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code per word, equal for equal words within one Python process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit code per run of `size` consecutive word codes."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size if len(out) else 0):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += codes[i : len(codes) - size + 1 + i]
    return out
