"""Tests for the scratch and checkpoint directories that store intermediate results."""

import os
from types import SimpleNamespace

import pytest

from assaymill.sources.workspace import (
    CHECKPOINT_SETTING,
    scratch_folder,
    get_checkpoint_dir,
    stage,
)


def test_scratch_folder_is_under_checkpoint_dir_and_cleaned_up(spark):
    with scratch_folder(spark, "trial") as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get(CHECKPOINT_SETTING))
        assert stage(spark.range(3), scratch_dir).count() == 3
    assert not os.path.exists(scratch_dir)


def test_cluster_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
