import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    run = tempfile.mkdtemp(prefix="starmart-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.starmart.output.dir", os.path.join(run, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(run, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
