"""Tests for scratch directory placement and cleanup."""

import pytest

from loadbay import storage
from loadbay.errors import SetupError
from tests.support import ids, numbers


def test_scratch_space_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "other").touch()
    with storage.ScratchSpace(spark, parent=str(tmp_path)) as scratch:
        assert ids(scratch.keep(numbers(spark, 2))) == [0, 1]
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_space_uses_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {storage.CHECKPOINT_DIR_CONF: "hdfs://host/shared/"}.get
    )
    assert storage.ScratchSpace(spark).folder.startswith("hdfs://host/shared/loadbay/")


def test_cluster_never_falls_back_to_local_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SetupError, match=storage.CHECKPOINT_DIR_CONF):
        storage.ScratchSpace(spark)


def test_only_paths_owned_by_this_process_can_be_removed(spark, tmp_path):
    for name in ("own/inner", "other"):
        (tmp_path / name).mkdir(parents=True)
    owned_path = storage.register_owned_path(f"{tmp_path}/own")
    for path in (f"{tmp_path}/other", f"{owned_path}/../other", str(tmp_path)):
        assert not storage.remove_owned_path(spark, path)
    assert storage.remove_owned_path(spark, f"{owned_path}/inner")
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["other", "own"]
