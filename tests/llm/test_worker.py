"""Test that workers cache expensive objects across tasks and evict them when idle."""

import weakref
from unittest.mock import Mock

from tallygrid.llm import worker
from tallygrid.llm.tokenizer import load_encoder


def test_cached_encoder_is_evicted_after_idle_timeout(byte_bpe, word_bpe, monkeypatch):
    clock = Mock(return_value=0)
    monkeypatch.setattr(worker, "monotonic", clock)
    idle_ref, active_ref = (
        weakref.ref(load_encoder(vocabulary.path))
        for vocabulary in (byte_bpe, word_bpe)
    )

    clock.return_value = worker.IDLE_TIMEOUT_SECONDS
    assert load_encoder(word_bpe.path) is active_ref()
    worker.cleanup_after_task()
    assert idle_ref() is not None

    clock.return_value += 1
    worker.cleanup_after_task()
    assert idle_ref() is None and active_ref() is not None
