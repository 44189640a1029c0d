import os
import zlib
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chemtide.llm import token_files as T
from chemtide.llm.store import shared_folder

SCHEMA = "doc_id long, text string"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def encoder():
    return T.Encoder(tokenizer_file())


def whole(text):
    """Ids of a text as the tokenizer itself gives them."""
    return encoder().tokenizer.encode(text, add_special_tokens=False).ids


def expected(rows):
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*whole(text or ""), 0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


texts = st.text(st.sampled_from("aZ9é日.'<|>-_ \t\n\r\x0b\x1c\x85\xa0 　​"), max_size=20)


@settings(max_examples=400, deadline=None)
@given(texts)
def test_pieces_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(encoder().ids(text), encoder().kind).tolist() == whole(text)


def test_round_trip_with_odd_rows(spark):
    rows = [(5, "five it's  here\n\n"), (1, None), (2, ""), (3, "word " * 30_000), (4, "<|endoftext|> inside"), (4, "again"),
            (None, "no id"), (7, "日本語 ñ"), *((k, f"text {k} " * (k % 9)) for k in range(10, 200))]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as file", "2 as start")
    out = T.encode_documents(df, tokenizer_file()).collect()
    assert sorted(map(tuple, out), key=lambda r: r[1]) == expected(rows)


def test_sequences_have_equal_length_and_masks(spark):
    rows = [(k, f"some words {k} " * 7) for k in range(50)]
    folder = shared_folder(spark, "sequence-test")
    files = T.write_sequences(spark.createDataFrame(rows, SCHEMA).coalesce(1), folder, tokenizer_file(), length=32).collect()
    ids, padded = [], 0
    for file in sorted(files, key=lambda f: f.first_id):
        for batch in T.sequences(folder, file.file):
            assert batch.column("input_ids").type.list_size == batch.column("attention_mask").type.list_size == 32
            mask = batch.column("attention_mask").flatten().to_numpy(zero_copy_only=False)
            ids += batch.column("input_ids").flatten().to_numpy()[mask].tolist()
            padded += int((~mask).sum())
    assert ids == [i for _, text in rows for i in (*whole(text), 0)]
    assert padded < 32 * len(files)


def test_empty_table(spark):
    assert T.encode_documents(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0


def test_pieces_give_the_ids_of_the_whole_text():
    encoder = T.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up text around the places where words are cut
    for text in ("don't,'t x'll.'s", "_a_b ,,foo,bar 3rd, x2y", "naïve's ﬁx́,y ²x²,", "a  b,\n\n c's\x1c,d e ",
                 "一二,aЖb.", "a<|endoftext|>b", "  "):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), encoder.kind).tolist() == whole
