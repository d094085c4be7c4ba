"""Own encoder and decoder against the sentencepiece library."""

import hashlib
import os
import random

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import piece_tokens as T

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
OWN = T.PieceTokens(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
ODD = ["", " ", "  a  b ", "▁x ▁▁ y", "tab\tnul\0 end\n\n", "𝄞 Größe naïve ﬁ ①", "x" * 3000,
       " lead", "<s> </s> <unk> <0x41>", "漢字かな", "1 000 000"]


def _own(text):
    words = OWN.words(pa.array([text], pa.large_string()))
    return [i for n in words.numbers for i in OWN.merge(words.distinct[n].as_py())]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" ▁ab\n"))))
def test_merging_without_the_librarys_help(text):
    ids = LIBRARY.encode(text)
    assert _own(text) == ids
    assert OWN.encode(pa.array([text, text], pa.large_string()))[0].tolist() == ids * 2
    assert OWN.decode(ids) == LIBRARY.decode(ids)


def test_documents(spark):
    rng = random.Random(2)
    letters = "aeiounrst hldcm, .é\n"
    texts = [*ODD, None, *("".join(rng.choices(letters, k=k)) for k in (10, 500, 20000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)] * 2,
                                 "doc_id long, text string, ids int")
    got = T.digests(docs, MODEL).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        ids = LIBRARY.encode("a" if r.id is None else texts[r.id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()
    assert {r.id: r.ids for r in T.encode(docs, MODEL).collect()}[5] == LIBRARY.encode(texts[5])
    assert T.digests(docs.limit(0), MODEL).count() == 0
