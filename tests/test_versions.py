"""Tests that an interrupted write leaves the last committed version readable."""

from types import SimpleNamespace

import pytest

from faultsieve.sources.storage import get_shared_dir
from faultsieve.sources.versions import VersionedDirectory, VersionedTable
from tests.support import rows


def test_interrupted_publish_is_not_visible(spark, tmp_path):
    directory = VersionedDirectory(spark, str(tmp_path / "a [b]"))
    assert directory.latest() is None
    with directory.publish() as first_version:
        first_version.notes["rows"] = 3
    with pytest.raises(KeyboardInterrupt), directory.publish() as interrupted_version:
        spark.range(5).write.parquet(interrupted_version.path)
        raise KeyboardInterrupt
    assert (directory.latest().number, directory.latest().notes) == (0, {"rows": 3})


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) as id")
        )
    assert rows(table.read()) == [(0,), (1,)]


def test_shared_dir_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
