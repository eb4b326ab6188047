import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus of edge cases.

    Covers nulls in every column, unusual characters, duplicate documents, shared lines and short
    benchmark items.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"Cookie notice {i}\n{generate_text(i)}" for i in range(12)],
        *[generate_text("copy")] * 9,
        f"{generate_text('long', 9000)} {generate_text('item', 30).upper()}",
        f"{generate_text('short', 10)}, {generate_text('item', 20)}",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (i - 3, text, ["xx", "yy", None][i % 3], ["big", None][i % 2])
            for i, text in enumerate(texts)
        ],
        labels=[
            (n, [1, 0, None, 1][n % 4], [0, None, 0, 0, 1][n % 5])
            for n in range(-3, 50)
        ],
        benchmark=[
            (10, generate_text("item", 30)),
            (9, generate_text("item", 14)),
            (9, "a A a"),
            (2, "two, three"),
            (3, None),
            (4, "!!!"),
            (5, "école"),
            (None, "nul"),
        ],
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
