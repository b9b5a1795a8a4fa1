"""Reading landing folders: line numbers survive files split over many tasks."""

import os
import random


def test_lookups_need_a_shared_folder_on_a_cluster():
    from types import SimpleNamespace

    import pytest

    from wardline.session import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
