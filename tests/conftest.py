import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
build_session = __import__("aitlens.session", fromlist=["build_session"]).build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=4, extra={"spark.ui.showConsoleProgress": "false"})
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def dataset_dirs(root):
    """Small campaign folders to test on: the one with odd rows and the smallest scale factor."""
    out = []
    for name in ("odd", "sf0.001"):
        for base in (os.path.join(root, name), os.path.join(os.path.dirname(root.rstrip("/")), name)):
            if os.path.isdir(base):
                out.append(base)
                break
    return out
