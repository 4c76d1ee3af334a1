import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from citeloom.llm.arrays import hash_spans, concat_utf8, slice_bounds, word_spans

TEXTS = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=8)


@given(TEXTS)
def test_word_spans_match_split_and_hash_without_collisions(texts):
    data, _ = concat_utf8(pa.array(["left out", *texts], pa.string())[1:])
    starts, ends = word_spans(data)
    words = [data[start:end] for start, end in zip(starts, ends)]
    assert words == [word for text in texts for word in (text or "").encode().split()]
    hashes = hash_spans(data, starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    assert [
        text
        for bounds in slice_bounds(pa.array(texts, pa.string()), 10)
        for text in texts[bounds]
    ] == texts
