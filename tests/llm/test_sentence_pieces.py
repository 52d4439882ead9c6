import os
import random

import pyarrow as pa
import pytest

from callsight.llm import jobs
from callsight.llm.sentence_pieces import encode_pieces, load_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")


def texts():
    draw = random.Random(1)
    odd = ["", " ", "  a  b ", "a▁b ▁c▁▁", "Hello  World's café 123 don't!!", "<s>x</s><unk><0x41>", "日本 \x00", "👩‍👩‍👧 ﬁ é é", "x" * 5000, " " * 99]
    odd += ["".join(draw.choices("abAB  éÉ1\n'stre.,!?ß日ñ▁ 　<>/", k=draw.randint(1, 60))) for _ in range(2000)]
    return odd + ["".join(chr(draw.choice([draw.randint(0, 0x250), draw.randint(0x250, 0xD7FF), draw.randint(0xE000, 0x10FFFF)]))
                          for _ in range(20)) for _ in range(2000)]


def test_ids_and_texts_equal_the_library():
    encoder = load_pieces(MODEL)
    for text in texts():
        ids = encoder.encode(text)
        assert ids == encoder.library.encode(text), text
        assert encoder.decode(pa.array([ids], pa.list_(pa.int32()))) == [encoder.library.decode(ids)] == [text.replace("▁", " ")], text
    encoder.check()


def test_bytes_that_form_no_character():
    encoder = load_pieces(MODEL)
    broken = [encoder.byte_ids[0xE0], encoder.byte_ids[0xA0], *encoder.encode("a")]
    assert encoder.decode(pa.array([broken], pa.list_(pa.int32()))) == [encoder.library.decode(broken)]


def test_a_difference_from_the_library_is_an_error():
    encoder = load_pieces(MODEL)
    encoder.unchecked["word"] = [5]
    with pytest.raises(ValueError, match="word"):
        encoder.check()
    encoder.unchecked.clear()


def test_documents_with_odd_rows(spark, tmp_path):
    rows = [(3, "Hello there"), (1, None), (1, None), (2, ""), (5, "x " * 20000), (None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids")
    found = encode_pieces(df, MODEL).collect()
    assert sorted(((r.doc_id or 0, len(r.ids), r.decoded[:11]) for r in found)) == [
        (0, 1, "a"), (1, 0, ""), (1, 0, ""), (2, 0, ""), (3, 2, "Hello there"), (5, 20001, "x x x x x x")]
    assert encode_pieces(df.limit(0), MODEL).collect() == []
    df.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {r.doc_id: (r.n_tokens, r.ids_sha256[:8], r.decoded_sha256[:8]) for r in jobs.encode_corpus_pieces(spark, str(tmp_path)).collect()}
    assert digests[2] == (0, "e3b0c442", "e3b0c442") and digests[3][0] == 2
