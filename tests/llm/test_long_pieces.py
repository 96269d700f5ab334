"""Byte-pair encoding of long pieces of text, such as encoded files, and of many new words, against the public library."""

import os
import random
import resource
import time

import pytest
import tiktoken

from cargowatch.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_long_pieces_equal_the_library(ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    dice, encoder = random.Random(6), byte_pairs.PrefixEncoder(ranks)
    for letters, n in (("abcdefgh", 5000), ("aA", 3000), ("é", 2000), ("the", 63), ("the", 64), ("the", 65), ("x", 66), ("=", 4000)):
        for _ in range(3):
            text = "".join(dice.choice(letters) for _ in range(n))
            ids = b"".join(encoder.encode(p.encode()) for p in byte_pairs.regex.findall(byte_pairs.SPLIT, text))
            assert ids == b"".join(t.to_bytes(4, "little") for t in known.encode_ordinary(text))


def test_memory_follows_the_length(ranks):
    dice, encoder = random.Random(7), byte_pairs.PrefixEncoder(ranks)
    text = "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    ids = encoder.encode(text.encode())
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000  # KB
    spell = {rank: token for token, rank in ranks.items()}
    assert b"".join(spell[int.from_bytes(ids[k : k + 4], "little")] for k in range(0, len(ids), 4)).decode() == text


def packed(ids):
    return b"".join(t.to_bytes(4, "little") for t in ids)


def test_new_pieces_of_any_length_equal_the_library(ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    dice, encoder = random.Random(8), byte_pairs.TextEncoder(ranks)
    sizes = [*range(1, 35), 63, 64, 65, 127, 128, 129, 255, 256, 257, 300]
    texts = ["", " ", "\0\0\0", "a  b\n\n c \t", "it's we'll 'd"]  # made-up words follow
    texts += ["".join(dice.choices(letters, k=n)) for letters in ("etaoin", "aA", "é文", "=-", "0123456789", "\0\x01", " \n") for n in sizes]
    texts += [" ".join(dice.sample(texts, 20)) for _ in range(20)]
    for _ in range(2):  # the second time from memory
        assert encoder.encode(texts) == [packed(known.encode_ordinary(t)) for t in texts]


def test_new_words_are_encoded_together(ranks):
    """Texts of words that were never seen take a fraction of the time that the same words take one by one."""
    dice = random.Random(9)
    words = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(20_000)]  # made up
    together, alone = byte_pairs.TextEncoder(ranks), byte_pairs.PrefixEncoder(ranks)
    start = time.process_time()
    found = together.encode([" ".join(words[k : k + 100]) for k in range(0, len(words), 100)])
    middle = time.process_time()
    one_by_one = [alone.encode((" " * (k % 100 > 0) + word).encode()) for k, word in enumerate(words)]
    assert b"".join(found) == b"".join(one_by_one)
    assert 3 * (middle - start) < time.process_time() - middle
