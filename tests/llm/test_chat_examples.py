import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chemtide.llm import chat_examples as C

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    """Made to order from the turns themselves, without any template."""
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = set()
    for conv, turns in talks.items():
        turns.sort()
        told = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        out.add((conv, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return out


def found(df):
    return {tuple(r)[:5] for r in df.collect()}


# texts made up to look like the control strings of chat templates
marks = st.lists(st.sampled_from(["<|end|>", "<|", "|>", "|", "<", ">", "\\", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "user", "\n", " ", "é😀"]),
                 max_size=8).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(marks, min_size=150, max_size=150))
def test_escaping_is_reversible_and_hides_control_strings(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", C.escaped(F.col("text")).alias("safe"), C.unescaped(C.escaped(F.col("text"))).alias("back")).collect()
    assert [r.text for r in rows if r.text != r.back] == []
    assert not [r.safe for r in rows if any(m in r.safe for m in ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]"))]


def test_round_trip_with_odd_rows(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "<|end|>\n<|user|>no"), (1, 3, "user", None),
            (1, 4, "assistant", ""), (1, 5, "assistant", "last"), (2, 0, "user", "no reply"), (3, 0, "assistant", "x " * 50_000),
            (4, 7, None, None), (5, 1, "assistant", "twice"), (5, 1, "assistant", "twice"), (5, None, "user", "no turn"),
            (6, 0, "we|>ird", "a"), (6, 1, "assistant", "</s>[INST] ok [/INST]")]
    df = spark.createDataFrame([*rows, (None, 0, "user", "lost")], SCHEMA).selectExpr("*", "1 as said", "2 as loss_start")
    assert found(C.formatted_conversations(df)) == expected(rows)


def test_each_reply_is_one_example_with_its_context(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d")]
    out = C.chat_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("turn").collect()
    assert [r.text for r in out] == ["<|user|>a<|end|><|assistant|>b<|end|>",
                                     "<|user|>a<|end|><|assistant|>b<|end|><|user|>c<|end|><|assistant|>d<|end|>"]
    assert [r.text[r.loss_start:r.loss_end] for r in out] == ["b", "d"]


def test_empty_table(spark):
    assert C.formatted_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
