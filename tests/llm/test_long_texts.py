"""Test that chunking a long text preserves filtering and packing results and bounds peak memory."""

import os
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reelworks.llm import batches, simhash, toxicity
from reelworks.llm.decontamination import MatchConfig, PassageShard
from reelworks.llm.deobfuscation import N_SYMBOLS, ORDER, Deobfuscator
from reelworks.llm.queries import TOKENIZER_NAME
from reelworks.llm.token_ids import Encoder
from tests.llm.texts import generate_text

TEXT = pa.array(
    [f"{generate_text(1, 2000)} s p 4 c e d.\n" * 300 + generate_text(2, 30)]
)


@pytest.fixture(params=["toxicity", "fingerprint", "benchmark", "token ids"])
def task(request) -> Callable[[], object]:
    deobfuscator = Deobfuscator(np.ones(N_SYMBOLS**ORDER, np.int16))
    terms = np.unique(toxicity._extract_terms(deobfuscator, pa.array(["spaced ba"]))[0])
    model = toxicity.ToxicityModel(
        deobfuscator, terms, np.full(len(terms), 0.1), 0.1, 0
    )
    shard = PassageShard(
        pa.table({"passage": [generate_text(2, 30)[-80:], "s p 4"], "origin": [1, 2]}),
        MatchConfig(),
    )
    batch = pa.record_batch({"key": [0], "text": TEXT})
    is_exact = pc.field("edits") == 0
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME).read_text())
    return {
        "toxicity": lambda: model._scores(TEXT),
        "fingerprint": lambda: simhash._compute_fingerprints(3, TEXT),
        "benchmark": lambda: pa.Table.from_batches(shard.search(batch))
        .filter(is_exact)["doc_end"]
        .unique()
        .sort(),
        "token ids": lambda: hash(encoder.encode(TEXT)[0].tobytes()),
    }[request.param]


def test_chunking_preserves_results_and_bounds_memory(task, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", TEXT.nbytes)
    unchunked = task()
    monkeypatch.setattr(batches, "CHUNK_BYTES", TEXT.nbytes // 50)
    tracemalloc.start()
    try:
        chunked, (_, peak_bytes) = task(), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert unchunked and chunked == unchunked and peak_bytes < 5 * TEXT.nbytes
