from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from compare import data_root  # the path above leads there


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import checkpoint_dir, get_session
    s = get_session("local[4]", shuffle_partitions=8)
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def con(root):
    from compare import duck
    return duck(root)
