"""A bounded, repeatable sample of labelled texts, and fitting a model on it in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents, or of all if there are fewer.

    Which ones hangs on a hash of doc_id alone. Rows with a NULL doc_id, label or text are
    left out; of several labels for one document the largest counts."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where((F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000 < int(share * 1_000_000))
    return docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id").select("text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Fit a model on a bounded sample on an executor and return its arrays of numbers."""

    def run(batches):
        parts = list(batches)
        pdf = pd.concat(parts) if parts else pd.DataFrame({"text": [], "label": []})
        model = fit(pdf.sort_values(["text", "label"], ignore_index=True))
        yield pd.DataFrame({"name": list(model), "numbers": [np.asarray(v, np.float64).tobytes() for v in model.values()]})

    rows = sample.repartition(1).mapInPandas(run, "name string, numbers binary").collect()
    if not rows:  # Spark runs no task on a table that it knows to be empty
        return fit(pd.DataFrame({"text": [], "label": []}))
    return {r["name"]: np.frombuffer(r["numbers"], np.float64) for r in rows}
