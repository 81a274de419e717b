import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from tidemart import build_session
    import tempfile
    warehouse = tempfile.mkdtemp(prefix="tidemart-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": f"{warehouse}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf01(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return str(data_root / "odd")
