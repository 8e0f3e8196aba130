import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(scale: str) -> str:
    """A folder of landed tables; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tollgate.session import build_session, ship_package

    ckpt = tmp_path_factory.mktemp("checkpoints")
    s = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(ckpt),
        },
    )
    s.sparkContext.setCheckpointDir(str(ckpt))
    ship_package(s)
    yield s
    s.stop()
