"""Where the sample data sets lie: the folder named by TEST_DATA_DIR."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)
