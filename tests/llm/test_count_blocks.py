from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vecspark.llm.count_blocks import sum_counts_by_key

NUMBERS = (
    st.integers(0, 2)
    | st.integers(0, 63).map(lambda bits: (1 << bits) - 1)
    | st.integers(0, (1 << 63) - 1)
)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=40))
def test_counts_are_summed_and_sorted_by_key_for_any_bit_width(rows):
    rows = rows + rows[::2]
    columns, counts = sum_counts_by_key(
        list(np.array(rows, np.int64).reshape(-1, 3).T), np.ones(len(rows), np.int64)
    )
    assert list(zip(zip(*columns), counts)) == sorted(Counter(rows).items())
