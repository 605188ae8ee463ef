"""Memory that the quality scores of one batch of texts take."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ratewise.llm import quality_model, wordhash


def test_features_of_few_texts_are_in_memory_at_once():
    # Made-up texts of 2 MB in all.
    batch = pa.record_batch({"doc_id": np.arange(2000), "text": ["some words of a text " * 50] * 2000})
    model = SimpleNamespace(value=(np.ones(1 << quality_model.BUCKET_BITS, np.float32), 0.0))
    # Powers of the hash base are kept for all later texts.
    wordhash._power(1)
    tracemalloc.start()
    scored = sum(len(x) for x in quality_model._score(model)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 2000
    assert peak < 60e6, peak
