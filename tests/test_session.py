"""The shared folder for staged tables."""

from __future__ import annotations

import pytest

from crashlens.session import fresh_dir, shared_dir


def test_fresh_dirs_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_an_unset_shared_folder_is_an_error():
    class Unset:
        """A session whose context has no checkpoint folder."""

        @property
        def sparkContext(self):
            return self

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Unset())
