"""Range partitioning of documents, with boundaries computed from their ids alone.

``repartitionByRange`` evaluates the upstream plan a second time just to sample the keys. With
precomputed boundaries, an expensive step can run once and assign its own shuffle partition ids.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdRanges:
    """Sorted id range boundaries (``cuts``) and the number of trailing ranges for null ids."""

    cuts: np.ndarray
    n_null_ranges: int

    def __len__(self) -> int:
        return len(self.cuts) + 1 + self.n_null_ranges

    def numbers(self, identities: pa.StructArray) -> np.ndarray:
        """Return the range index of each ``identity``, non-decreasing in identity order.

        Rows whose id spans several ranges are distributed across them by text hash.
        """
        ids = identities.field("doc_id").fill_null(0).to_numpy()
        first, last = (self.cuts.searchsorted(ids, side) for side in ("left", "right"))
        is_null_id = np.asarray(identities.field("lacks_id"))
        first[is_null_id], last[is_null_id] = (
            len(self) - max(1, self.n_null_ranges),
            len(self) - 1,
        )
        hash_prefix = (identities.field("text_hash").to_numpy() >> 32) + 2**31
        return (first + (hash_prefix * (last - first + 1) >> 32)).astype(np.int32)


def compute_id_ranges(docs: DataFrame, n: int) -> IdRanges:
    """Compute about ``n`` ranges with similar row counts. Reads only ``doc_id``, a long column."""
    probabilities = F.expr(f"array({', '.join(f'{i / n}D' for i in range(n))})")
    quantiles = F.percentile_approx("doc_id", probabilities, max(10_000, 10 * n))
    n_rows, n_ids, id_quantiles = docs.agg(
        F.count("*"), F.count("doc_id"), quantiles
    ).first()
    n_ranges = math.ceil(n * n_ids / max(1, n_rows))
    boundaries = [id_quantiles[n * i // n_ranges] for i in range(1, n_ranges)]
    return IdRanges(np.array(boundaries, np.int64), n - n_ranges)
