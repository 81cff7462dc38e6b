"""Token counts against the tokenizer on whole texts. All texts are made up."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.token_counts import count_tokens, load_tokenizer, safe_parts, token_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_whole_texts(spark):
    long_text = "Some words,  and\n\nmore 12 é<|endoftext|> x's\t" * 9000
    texts = [long_text, "", "a" * 200_000, " ", "<|endoftext|>", "tail \n", long_text[:-3], None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r[0]: r[1] for r in rows.select("i", count_tokens(F.col("text"), PATH)).collect()}
    whole = Tokenizer.from_file(PATH)
    assert found == {
        i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)
    }


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab1 \n\t.'sé<|>") | st.characters(exclude_categories=["Cs"])))
def test_parts_add_up(text):
    tokenizer = load_tokenizer(PATH)
    parts = list(safe_parts(text, 3))
    assert "".join(parts) == text
    assert sum(token_lengths(tokenizer, parts)) == token_lengths(tokenizer, [text])[0]
