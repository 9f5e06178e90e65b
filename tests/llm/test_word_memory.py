import os

import pyarrow as pa

from riskloom.llm import packing


def test_encoder_forgets_rare_words_and_gives_the_same_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts: new words in each, and some that come again and again.
    texts = [pa.array([" ".join(f"common{'abc'[j % 3]} w{chr(97 + i)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(300))]) for i in range(20)]
    every = packing.WordEncoder(path)
    want = [every.encode(text)[0].tolist() for text in texts]
    monkeypatch.setattr(packing, "KNOWN_WORDS", 500)
    few = packing.WordEncoder(path)
    assert [few.encode(text)[0].tolist() for text in texts] == want
    assert len(few._known) + len(few._older) < 2500 < len(every._known)
