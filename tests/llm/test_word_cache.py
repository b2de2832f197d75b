import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmine.llm.word_cache import MAX_WORD_BYTES, WordCache

WORDS = st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"abcdefgh"]), min_size=1).map(
    b"".join
)


def binary(values):
    return pa.array(values, pa.binary())


def fake_token_ids(word):
    """Return fake token IDs of varying length, possibly empty."""
    return word[::-1] * (len(word) % 3)


def add_to_cache(cache, words):
    cache.add(binary(words), binary([fake_token_ids(word) for word in words]))


@settings(deadline=None)
@given(st.integers(1, 20), st.lists(st.lists(WORDS, unique=True)))
def test_lookup_returns_correct_ids_or_null_at_any_load_factor(capacity, batches):
    cache, seen = WordCache(capacity), []
    for words in batches:
        cached_ids = cache.get(binary(words)).to_pylist()
        add_to_cache(
            cache, [word for word, ids in zip(words, cached_ids) if ids is None]
        )
        seen += words
        for word, ids in zip(seen, cache.get(binary(seen)).to_pylist(), strict=True):
            assert ids in (None, fake_token_ids(word))


def test_early_entries_are_not_evicted_by_later_inserts():
    cache = WordCache(2000)
    early_words = [b" word%d" % i for i in range(300)]
    add_to_cache(cache, early_words)
    for batch in range(40):
        latest_words = [b" rare%d-%d" % (batch, i) for i in range(200)]
        add_to_cache(cache, latest_words)
    assert cache.get(binary(early_words)).to_pylist() == [
        fake_token_ids(word) for word in early_words
    ]
    assert cache.get(binary(latest_words)).null_count < len(latest_words) // 4


def test_resolves_hash_collisions_and_skips_oversized_words():
    colliding_words = [
        b"12345678%c" % letter + b"-" * (MAX_WORD_BYTES - 9) for letter in b"abc"
    ]
    cache = WordCache(100)
    oversized_word = b"x" * (MAX_WORD_BYTES + 1)
    add_to_cache(cache, [*colliding_words[:2], oversized_word])
    expected = [
        fake_token_ids(colliding_words[0]),
        fake_token_ids(colliding_words[1]),
        None,
        None,
    ]
    assert cache.get(binary([*colliding_words, oversized_word])).to_pylist() == expected
