import pytest


@pytest.fixture(scope="session")
def corpus(city):
    """Return the directory of 1,000 documents with their pages, labels and benchmark, shared with the city tables."""
    return city
