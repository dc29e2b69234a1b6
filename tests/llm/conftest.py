import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with signs, accents, special strings, runs of white space and no white space at all."""
    import random

    rng = random.Random(8)
    parts = ["the", " the", "The.", " isn't", "'s", "é", "é", " ñandú,", "İstanbul", "ΣΑΣ", "\n", "\n\n", "  ", "\t", "\xa0", " ", "\x1c", " ", "123", " 45%", "<|endoftext|>", "<|startoftext|>", "***", "日本語", "🙂", "\x00", "antidisestablishment", " x_y", "ﬁ", "&amp;"]
    texts = ["", " ", "a", "a" * 3000, "word " * 2000, " \n" * 50 + "x", "don't stop'll 'S"]
    return texts + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
