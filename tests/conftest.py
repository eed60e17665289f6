import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("venuespread-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tables_dir(tmp_path):
    """A fresh folder for tables a test builds itself."""
    return str(tmp_path / "tables")


def write_tables(spark, tables_dir, **tables):
    """Write ``name=(rows, ddl)`` pairs as ``{tables_dir}/{name}.parquet``."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{tables_dir}/{name}.parquet")
