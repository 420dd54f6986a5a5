import pytest

# Made up for the tests: repeats, blanks, other scripts, markers, long words and nothing at all.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "A b", "One two three four five six seven.", "One two three four five six seven.", "ß É ñ 🙂 漢字 ½²",
    "<s> </s> <|end|> ▁under▁ score", "x" * 3000, "word " * 2000, "tab\tand\x0bvertical\r\nlines", "1234567890 " * 30, "\x00 zero",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, nulls in other columns, and columns named like results."""
    from learnlake.llm.tables import bound_batches

    bound_batches(spark)
    rows = [(i, t, None if i % 3 else "web", None, i, "clash", -1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, score string, n_bytes int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
