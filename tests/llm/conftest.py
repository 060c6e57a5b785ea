import pytest

#: Made-up texts that are awkward on purpose: no text, no words, one word, other scripts, controls, and repeats.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Word", "a  b\t c \n\n d ", "ümläut çédille 漢字 emoji 🙂 end", "x" * 300, "no\x1cbreak here\x00 now",
    "▁ ▁▁ marks  ", "<s> </s> <|endoftext|>", "it's we'll 12345 3.14 $$$ ###",
]


def sentence(seed: int, words: int = 12) -> str:
    """Invented words that depend on the seed only."""
    state, out = seed * 2654435761 % 2**32 + 1, []
    for _ in range(words):
        state = state * 1103515245 % 2**31 + 12345
        out.append("".join("bdfklmnprst"[state >> s & 7] + "aeiou"[(state >> s) % 5] for s in (4, 9, 14)))
    return " ".join(out).capitalize() + "."


def passage(seed: int, sentences: int = 6) -> str:
    return " ".join(sentence(seed * 100 + k) for k in range(sentences))


@pytest.fixture(scope="session")
def documents(spark):
    """Rows (doc_id, text) with copies, near copies, shared passages, odd texts, a missing id and a clashing column."""
    texts = [*ODD_TEXTS, *(passage(k) for k in range(12))]
    texts += [passage(3), passage(3).replace("a", "e", 1), passage(4) + "\n" + passage(50), passage(60) + " " + passage(50) + " " + passage(61)]
    texts += [passage(9, 40), passage(9, 40).replace(sentence(903), sentence(7)), "\n".join([sentence(1)] * 9), passage(5).upper()]
    rows = [(k * 3 if k != 14 else None, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
