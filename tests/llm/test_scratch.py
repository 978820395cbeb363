"""Intermediate tables need a folder that all machines share."""

import pytest

from jobtrail.llm import scratch


def test_session_without_shared_folder_is_refused(spark, monkeypatch):
    def missing(_):
        raise RuntimeError("spark.checkpoint.dir is not set")

    monkeypatch.setattr(scratch, "checkpoint_root", missing)
    with pytest.raises(RuntimeError):
        scratch.written(spark.range(1), "numbers")
