"""MinHash signatures of hashed shingle sets, computed per Arrow batch.

``minhash_signature`` is a vectorised pandas UDF: each row's shingle hashes
(``array<bigint>``) map to ``num_hashes`` minima of multiply-shift hash
functions.  The hash parameters derive from a fixed seed, so a signature
is the same on every executor and in every run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _parameters(num_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=num_hashes, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=num_hashes, dtype=np.uint64)
    return a, b


def minhash_signature(hashes: Column, num_hashes: int = 100, seed: int = 7) -> Column:
    """``array<bigint>`` of ``num_hashes`` minima over a row's shingle hashes."""
    a, b = _parameters(num_hashes, seed)

    @pandas_udf("array<bigint>")
    def signature(col: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for values in col:
                x = np.asarray(values, dtype=np.int64).view(np.uint64)
                if x.size == 0:
                    out.append(np.zeros(0, dtype=np.int64))
                    continue
                mixed = (x[:, None] * a[None, :] + b[None, :]) >> np.uint64(1)
                out.append(mixed.min(axis=0).astype(np.int64))
        return pd.Series(out)

    return signature(hashes)
