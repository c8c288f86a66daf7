from types import SimpleNamespace

import pytest

from vigil.session import checkpoint_root


@pytest.mark.parametrize("master", ["spark://head:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_checkpoint_folder(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
