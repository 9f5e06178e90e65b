import tracemalloc

import pyarrow as pa

from riskloom.llm import near_dedup
from riskloom.llm import text_arrays as ta


def test_sketches_of_many_texts_take_little_memory():
    # Made-up texts, 4 MB in all.
    texts = [" ".join(f"w{(i * 31 + j * j) % 5003}" for j in range(400)) for i in range(1700)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1700), pa.int64()), "digest": pa.array([b"-"] * 1700), "text": texts})
    ta._powers.cache_clear()
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in near_dedup._sketch(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1700
    assert peak < 20 << 20
