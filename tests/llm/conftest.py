import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``{id: text}`` or ``[(id, text), ...]``; their columns carry
    names that a careless operator would clash with."""

    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, text, "en", None if i is None or i % 5 == 0 else f"s{i % 5}", None) for i, text in rows]
        docs = spark.createDataFrame(rows, DOCUMENTS)
        return docs.selectExpr("*", "'mine' AS kept", "'mine' AS component", "'mine' AS print", "'mine' AS row_key")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the cases that tend to break text operators."""
    prose = " ".join(f"word{i * i % 97} goes{i % 13}" for i in range(60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "short text"),
        (5, prose),
        (6, prose.upper()),
        (7, prose + " tail"),
        (8, "Ünïcode ÄÖ  nbsp \U0001f600 end"),
        (9, "ünïcode äö  nbsp \U0001f600 end"),
        (10, "x" * 50_000),
        (11, "long line of a notice here\n" * 2_000),
        (12, "a b c d e f g " * 30),
        (13, prose),
        (13, prose),
        (None, prose),
        (None, "no id and no copy"),
        (14, "<|endoftext|> and it's  two  spaces　wide"),
    ]
