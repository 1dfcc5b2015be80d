import os
from pathlib import Path


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])
