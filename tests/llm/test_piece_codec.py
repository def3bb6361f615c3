import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coverroute.llm import jobs
from coverroute.llm.piece_codec import (SLICE_BYTES, PieceModel, decode_pieces, encode_batch, encode_in_slices,
                                        encode_pieces)
from tests.llm import texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with spaces, line breaks and signs in odd places.
ODD = ["", " ", "   a  b ", "\n\na \n b", "a\n", "\t x\r\n", "<s> </s> <0x0A>", "ﬁ①é é", "a\x00b",
       "日本語 の テキスト", "😀😀 👩‍👩‍👧", "-" * 300, " " * 70 + "x", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "word" * 2000]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(PATH)


def test_ids_equal_the_library(model):
    library = SentencePieceProcessor(model_file=PATH)
    rng = random.Random(4)
    signs = "  \nabcdethinger.,!?éüß0123#*-_/ΩЖ中"
    some = ODD + [texts.prose(i, 80) for i in range(20)] + [t for t in texts.ODD_TEXTS if t]
    some += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(3000)]
    got = encode_batch(model, pa.array(some)).to_pylist()
    for text, ids in zip(some, got):
        assert ids == library.encode(text), repr(text[:80])


def test_round_trip(spark, model):
    data = [(i, t) for i, t in enumerate(ODD + texts.ODD_TEXTS + [texts.prose(i, 50) for i in range(30)])]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    coded = docs.withColumn("ids", encode_pieces(F.col("text"), model))
    back = coded.withColumn("back", decode_pieces(F.col("ids"), model))
    assert back.filter(~F.col("back").eqNullSafe(F.col("text"))).count() == 0
    assert back.filter("text is null and ids is null").count() == 1
    assert docs.limit(0).withColumn("ids", encode_pieces(F.col("text"), model)).count() == 0


def test_ids_of_a_large_batch_come_in_slices(model):
    some = [*ODD, None, *["a few words\n" * 20_000] * 60]
    parts = list(encode_in_slices(model, iter([pa.array(some), pa.array([], pa.string()), pa.array(ODD)])))
    assert max(p.nbytes for p in parts) < 2 * SLICE_BYTES < sum(p.nbytes for p in parts)
    assert pa.concat_arrays(parts).to_pylist() == encode_batch(model, pa.array(some + ODD)).to_pylist()


def test_job_tells_whether_texts_are_restored(spark, tmp_path):
    data = texts.rows(extra=["a\u2581b"])  # the sign that stands for a space in pieces
    got = texts.by_id(jobs.piece_ids_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    assert {i for i, r in got.items() if not r.restored} == {data[-1][0]}
