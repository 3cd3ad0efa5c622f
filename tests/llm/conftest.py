"""Input data fixtures for the corpus query tests."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.support import to_document_rows, make_edge_case_documents, write_tables

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://telecom/x",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://www.example.com/EN/",
        "http://a.www.example.com/en/",
    ),
    *(
        "http://awww.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/en",
    ),
    *(
        "http://example.com:80/en/",
        "http://u@example.com/en/",
        "http://example.com./en/",
    ),
    *(
        "http://example.com?/en/",
        "http://example.com#/en/",
        "http://a.net/es/?x=://b.com/",
    ),
    *(
        "x?y=http://.net/fr/#z",
        "http://É\n.net/fr/\n",
        "http://a.net//es/",
        "ftp://a..net/es/😀",
    ),
    "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
]


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write edge-case tables with frequent nulls, ties, duplicates and extreme values."""
    rng = Random(2)
    documents = make_edge_case_documents()
    vectors = [(n, rng.choices([-0.3, -0.001, 0, 0.5], k=4)) for n in range(-60, 140)]
    malformed = [None, [1.0, None], [float("nan")], [float("inf"), 1.0], [], [9.0] * 7]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=to_document_rows(documents),
        labels=[
            *((100 + n, n % 7 and 1) for n in range(70)),
            (1, 0),
            (8, 1),
            (8, 0),
            (9, None),
        ],
        embeddings=[
            *vectors,
            *vectors[9:12],
            *zip(range(150, 450, 50), malformed),
            (None, [1.0]),
        ],
        pages=[*enumerate(EDGE_CASE_URLS), *[(None, "http://a.net/es/")] * 2],
    )


@pytest.fixture(params=["typical", "odd"])
def folder(request):
    """Parametrize a test over the typical and edge-case data directories."""
    return request.getfixturevalue(request.param)
