import glob
import os
import tempfile

import duckdb
import pytest

from loglens.session import local_session

DATA = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA, "sf0.01")
SMALL = os.path.join(DATA, "sf0.001")
ODD = os.path.join(DATA, "odd")


@pytest.fixture(scope="session")
def spark():
    s = local_session("loglens-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-test-ckpt-"))
    yield s


def duck_for(folder):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


@pytest.fixture(scope="session")
def duck():
    return {SF: duck_for(SF), ODD: duck_for(ODD), SMALL: duck_for(SMALL)}
