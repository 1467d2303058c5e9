import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.batches import slice_text_batches
from meterloom.llm.words import LOWERCASE_TABLE, split_words
from tests.llm.support import tokenize_lowercase

TEXTS = st.lists(st.text("aAbÉé \n\x0b\x00\x1f ", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["cut off", *texts])[1:], LOWERCASE_TABLE)
    assert (words.bounds[1:] - words.bounds[:-1]).tolist() == [
        len(tokenize_lowercase(text)) for text in texts
    ]
    expected_words = [word for text in texts for word in tokenize_lowercase(text)]
    assert (
        len(set(expected_words))
        == len(set(words.hashes))
        == len(set(zip(expected_words, words.hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array(variants), LOWERCASE_TABLE).hashes)) == 100


def test_batch_slicing_preserves_all_rows_without_splitting_texts():
    texts = ["a" * 4, "", "b" * 50, "c", "d" * 9]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert slices == [texts[:3], texts[3:]]
