import os

import pytest

from tests.llm.samples import write_corpus
from tiffinhouse.llm.byte_bpe import load_default_vocabulary


@pytest.fixture(scope="session")
def corpus(sample_folders):
    """Return the path to a sample corpus of 1,000 documents."""
    return os.path.join(sample_folders, "sf0.01")


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()
