import itertools
import tempfile

import numpy as np
import pytest

from shiftcost.llm import token_files
from shiftcost.llm.tokenizers import tokenizer, vocabulary_path
from tests.llm.samples import documents, prose

VOCABULARY = vocabulary_path("word_bpe_49k.json")
END = 1


def expected(text):
    return [*tokenizer(VOCABULARY).encode(text or "", add_special_tokens=False).ids, END]


def test_words_encode_like_whole_texts():
    encoder = token_files.WordEncoder(VOCABULARY)
    odd = ["", " ", "á ́b", "ΣΑΣ Σ İx ǅ", "it's 'S ' s we'LL", "<|endoftext|>a <|startoftext|>", "a\x1cb\x85c d　e\tf\r\ng",
           "日本語 １２ ½ Ⅷ²", "ᄀ ᅡᆨ", "x" * 5000, *("".join(map(chr, (c for c in range(k, k + 300) if not 0xD800 <= c < 0xE000)))
                                                          for k in range(0, 0x20000, 300))]
    for text in odd + odd[::-1]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == expected(text)[:-1], text


def test_vocabularies_with_blanks_are_refused():
    with pytest.raises(ValueError):
        token_files.WordEncoder(vocabulary_path("byte_bpe_50k.json"))


def test_documents_come_back_in_order_with_their_starts(spark, monkeypatch):
    rows = [(i * 7 % 101 - 5, prose(i % 13 * 20, i), "s") for i in range(101)]
    rows += [(500, None, "s"), (501, "", "s"), (None, "no id", "s"), (3, "again", "s"), (3, "again", "s"), (502, prose(30_000, 1), "s")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(documents(spark, rows, extra=("part", "ids")).repartition(5), path, VOCABULARY, END)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(i for i, *_ in rows if i is not None)]
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    want = sorted((str(i), expected(t)) for i, t, _ in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    monkeypatch.setattr(token_files, "BATCH_BYTES", 64)  # runs of very few documents
    part = spark.read.parquet(f"{path}/index").orderBy("part").first()
    runs = list(token_files.read_part(path, part["name"], part["documents"], part["id_bytes"]))
    assert sum(len(keys) for keys, _, _ in runs) == part["documents"] and sum(len(ids) for _, _, ids in runs) == part["tokens"]


def test_no_documents_give_an_empty_index(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(documents(spark, [(1, "a", "s")]).limit(0), path, VOCABULARY, END)
    assert token_files.read_token_files(spark, path).count() == 0
