"""Fixtures for the corpus operators."""

import os
import random
from pathlib import Path

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
