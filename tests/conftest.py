import tempfile

import pytest

from visitlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="visitlens-warehouse-")
    session = local_session(cores=4, shuffle_partitions=8, app="visitlens-tests", warehouse_dir=warehouse)
    yield session
    session.stop()
