import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from enrollsync.llm.memo import FIELD_BYTES, DirectMappedCache

# Arbitrary byte strings, plus strings that differ only in zero padding or past the field width.
STRINGS = st.binary(max_size=2 * FIELD_BYTES) | st.builds(
    lambda num_zeros, suffix: bytes(num_zeros) + suffix,
    st.integers(0, FIELD_BYTES + 1),
    st.sampled_from([b"", b"\x01", b"a"]),
)


@settings(deadline=None, database=None)
@given(
    st.lists(STRINGS, max_size=30),
    st.sampled_from([1, 3, 1000]),
    st.sampled_from(
        [
            lambda string: string * 2,
            lambda string: string[::-1],
            lambda string: string[-2:],
        ]
    ),
)
def test_cached_results_match_function_despite_collisions(strings, slots, function):
    cache = DirectMappedCache(slots)
    for batch in (strings[::2], strings, [], strings[::-1]):
        assert cache.map(function, pa.array(batch, pa.binary())).to_pylist() == list(
            map(function, batch)
        )


def test_entries_within_size_limit_are_computed_once():
    cache, calls = DirectMappedCache(1 << 16), []
    strings = [b"", b"word", b"x" * (FIELD_BYTES - 1), b"x" * FIELD_BYTES]
    for _ in range(2):
        cache.map(lambda string: calls.append(string) or string[:3], pa.array(strings))
    assert calls == [*strings, strings[-1]]
