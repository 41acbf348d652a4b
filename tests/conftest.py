import os
import tempfile

import pandas as pd
import pytest

from contrail.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="contrail-tests-")
    session = build_session(
        "local[4]", app_name="contrail-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="contrail-case-")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        return _norm(value.tolist())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item") and not isinstance(value, str):
        value = value.item()
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        value = round(float(value), 6)
        return int(value) if value.is_integer() else value
    return value


def rows_of(frame, columns=None):
    """Order-insensitive, normalized rows of a pandas frame (or Spark DataFrame)."""
    if hasattr(frame, "toPandas"):
        frame = frame.toPandas()
    columns = columns or list(frame.columns)
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False):
        out.append(tuple(str(_norm(v)) for v in rec))
    return sorted(out)
