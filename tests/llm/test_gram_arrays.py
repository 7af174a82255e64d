import numpy as np
import pytest
import zstandard

from tallyhouse.llm.arrays import compress, decompress
from tallyhouse.llm.suffix_tree import distinct


@pytest.mark.parametrize("dtype", [np.int32, np.int64, np.float32, np.float64])
@pytest.mark.parametrize("numbers", [[], [0, 0], [255, 256], [3, -1], [1 << 30, 7]])
def test_compression_round_trip_preserves_values(numbers, dtype):
    assert decompress(compress(np.array(numbers, dtype)), dtype).tolist() == numbers


def test_unused_high_bytes_are_dropped_before_compression(monkeypatch):
    monkeypatch.setattr(zstandard, "compress", lambda data, level: data)
    assert len(compress(np.arange(1000, dtype=np.int64))) == 1 + 2 * 1000


@pytest.mark.parametrize("size", [0, 1, 1024])
@pytest.mark.parametrize("bits", [1, 19, 26, 62])
def test_distinct_ranks_tuples_lexicographically_at_any_bit_width(size, bits):
    random = np.random.default_rng(1)
    keys = random.choice(random.integers(0, 1 << bits, 5), (4, size))
    tuples = list(map(tuple, keys.T.tolist()))
    expected = sorted(set(tuples))
    positions, ranks = distinct(keys)
    assert [tuples[i] for i in positions] == expected
    assert [expected[rank] for rank in ranks] == tuples
