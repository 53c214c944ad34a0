import pytest
from vecspark.llm import (
    batches,
    count_blocks,
    hash_arrays,
    phrase_counts,
    repeated_spans,
    set_links,
)
from vecspark.plans import groups

_LOWERED_LIMITS = [
    (groups, "MIN_SPLIT_ROWS", 3),
    (batches, "CHUNK_BYTES", 3000),
    (count_blocks, "MAX_DESTINATIONS", 2),
    (hash_arrays, "MAX_MAPPED_BYTES", -1),
    (phrase_counts, "BUCKETS", 2),
    (repeated_spans, "MAX_BUCKET_SEGMENTS", 3),
    (repeated_spans, "_SORT_BYTES", 2000),
    (set_links, "BLOCK_SETS", 8),
]
