import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from callsight.llm import jobs
from callsight.llm.bpe import encode_and_decode, list_array, load_encoder
from callsight.llm.token_files import read_tokens, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


def texts():
    draw = random.Random(1)
    odd = ["", " ", "aaaaaaaaaaaaa aaa aa", "Hello  World's café 123 don't!!", "a <|endoftext|> x<|startoftext|>", "日本 \x00",
           "ΑΣ ΑΣ. İstanbul", "é ½ ²³", "\x1c\x1d a\x1eb", "a\x85b​c　d", "𝒳 👩‍👩‍👧 ﬁ ǅ", "a\n  b \n\n c\t\t ", "it's IT'S 'LL"]
    odd += [f"{a}{b} {a}{b}" for a in ("'s", "'t", "'re", "'ll", "'", "7") for b in ("tate of the art", "is", "", "5", "é")]
    odd += ["".join(draw.choices("abAB  éÉ1\n'stre.,!?ß日ñ", k=draw.randint(1, 60))) for _ in range(300)]
    odd += ["".join(chr(draw.choice([draw.randint(1, 0x250), draw.randint(0x250, 0x3000)])) for _ in range(20)) for _ in range(200)]
    return odd


def test_encoder_gives_the_library_ids():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    encoder, library = load_encoder(path), Tokenizer.from_file(path)
    for text in texts():
        ids, expected = encoder.encode(text), library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert encoder.decode(list_array([ids]))[0].as_py() == library.decode(expected, skip_special_tokens=False)


def test_documents_with_odd_rows(spark):
    rows = [(3, "Hello there"), (1, None), (1, None), (2, ""), (5, "x " * 20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids")
    found = encode_and_decode(df, os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    assert sorted((r.doc_id, len(r.ids), r.decoded[:13]) for r in found) == [
        (1, 0, ""), (1, 0, ""), (2, 0, ""), (3, 2, "hello</w> the"), (5, 20000, "x</w> x</w> x")]
    assert encode_and_decode(df.limit(0), os.path.join(FOLDER, "word_bpe_49k.json")).collect() == []


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = [(i * 7 % 1009, t) for i, t in enumerate([*texts(), None])]
    out = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), path, out)
    assert {r.doc_id: r.tokens for r in read_tokens(spark, out).collect()} == {
        i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in docs}


def test_starts_and_checksums_of_token_files(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    docs = [(i * 7 % 1009, t) for i, t in enumerate([*texts()[:300], None])] + [(7, "a repeated id"), (7, "a repeated id"), (None, "no id")]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    expected, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, (d[1] or "").encode())):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = sorted(map(tuple, jobs.write_corpus_tokens(spark, str(tmp_path)).collect()), key=lambda r: r[1])
    assert found == expected
