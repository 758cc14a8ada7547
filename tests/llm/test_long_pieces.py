import os
import random

import pytest
import tiktoken

from blotter.llm import byte_pairs, packing


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return byte_pairs.BytePairs(file.read())


def _letters(n: int, alphabet: str, seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(alphabet) for _ in range(n))


@pytest.mark.parametrize("text", [
    "a" * 3001, "=" * 5003, "abc" * 700, " " * 2001 + "x", "internationalisation" * 40, "привет" * 200,
    "ab" * 300 + _letters(500, "etaoin", 1) + "the" * 300,
    *[_letters(300 + 40 * i, "etaoinshrdlucmfwypvbgkjqxz"[:i + 2], i) for i in range(24)],
    _letters(100_000, "etaoinshrdlucmfwypvbgkjqxz", 3)], ids=lambda t: f"{t[:8].strip()}-{len(t)}")
def test_long_runs_have_the_ids_of_the_library(codec, text):
    library = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=codec.by_bytes, special_tokens={})
    ids = codec.encode([text])[0]
    assert ids.tolist() == library.encode_ordinary(text)
    assert codec.decode([ids]) == [text.encode()]
