"""Documents made up for these tests, with odd rows: NULLs, empty and long texts, copies, clashing names."""

import random

import pytest

WORDS = "the of and river stone lamp winter garden paper cloud music silver table window bread mountain".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ly", "ed", "er"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = {i: prose(i, 30 + i) for i in range(40)}
    texts |= {40: None, 41: "", 42: " \n\t ", 43: texts[3], 44: texts[3], 45: prose(99, 6_000), 46: "word",
              47: texts[5] + " tail", 48: "é" * 30, 49: "a  b \n\n c   d "}
    rows = [(i, t, "shadow", 7) for i, t in texts.items()] + [(3, texts[3], "shadow", 7), (None, texts[4], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, _key int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture()
def texts_encoded(monkeypatch) -> list[str]:
    """The texts that tokenizers made in the test are asked to encode as such, in order."""
    import tokenizers

    given, made = [], tokenizers.Tokenizer

    class Watched:
        def __init__(self, data: bytes):
            self.inner = made.from_buffer(data)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_buffer": Watched, "from_file": made.from_file}))
    return given
