"""Tokenizer alignment against a walk over both token lists, and encoders against the tokenizers themselves."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwatch.llm import encoders
from dockwatch.llm.alignment import align_tokenizers, with_link_counts
from dockwatch.llm.encoders import ByteEncoder, PieceEncoder, text_parts
from dockwatch.llm.storage import stored

# Made-up texts with special marks, many scripts, odd spaces and long words.
TEXTS = [None, "", " ", "a", "<|endoftext|> in <s> a text", "Ünï 世界    😀😀 x\r\n\n y  z ", "don't I'LL we've", "x" * 3000, "word " * 2000,
         "؀̧ ١٢٣ ½ ǅ ﻿\x00   end\t\t", "a▁b", "\n\nline\n", "   x", "ﬁ é é", " lead", "<0x41> \x1c \x1f y"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain(folder):
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    return encoder


@pytest.fixture(scope="module")
def pieces(folder):
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def test_encoders_give_the_ids_of_the_tokenizers(folder, plain, pieces, monkeypatch, data_root, spark):
    texts = [text for text in TEXTS if text] + [" " * 2_000_000 + "a", "\n" * 2_000_000]
    texts += [row.text for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect() if row.text]
    a, b = ByteEncoder(folder), PieceEncoder(folder)
    for size in (encoders.PART_CHARS, 50):
        for text in texts if size > 50 else texts[-60:]:
            parts = list(text_parts(" " + text, size))
            assert "".join(parts) == " " + text
            assert [number for part in parts for number in a.ids(part)] == plain.encode(" " + text, add_special_tokens=False).ids
            if "▁" not in text:
                assert [number for part in parts for number in b.ids(part)] == pieces.encode(text)


def walked(plain, pieces, lengths, text: str | None) -> tuple[int, int, list]:
    """Groups of ids by moving on in the shorter side until both end together."""
    if not text:
        return 0, 0, []
    a, b = plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    given = b"".join(bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()
                     for number, piece in ((number, pieces.id_to_piece(number)) for number in b))
    if given != (" " + text).encode():
        return 0, 0, []
    width = lambda number: 1 if pieces.is_byte(number) else len(pieces.id_to_piece(number).replace("▁", " ").encode())
    groups, i, j, ahead = [([], [])], 0, 0, 0
    while i < len(a) or j < len(b):
        if ahead <= 0 and i < len(a):
            groups[-1][0].append(a[i])
            ahead, i = ahead + lengths[a[i]], i + 1
        else:
            groups[-1][1].append(b[j])
            ahead, j = ahead - width(b[j]), j + 1
        if ahead == 0:
            groups.append(([], []))
    return len(a), len(b), groups[:-1]


def test_alignment_equals_a_walk(spark, folder, plain, pieces, data_root):
    rows = [(None if i == 3 else i, text, "clashing") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "clashing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").union(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 100, "text", "lang"))
    lengths = ByteEncoder(folder).lengths
    given = [(row.doc_id, *walked(plain, pieces, lengths, row.text)) for row in docs.collect()]
    links = Counter((a[-1], b[-1]) for *_, groups in given for a, b in groups)
    highest = Counter()
    for (_, b), count in links.items():
        highest[b] = max(highest[b], count)
    expected = []
    for doc_id, n_a, n_b, groups in given:
        own = [(a[-1], b[-1]) for a, b in groups]
        expected.append((doc_id, n_a, n_b, len(own), len(own), sum(links[pair] == highest[pair[1]] for pair in own), sum(links[pair] for pair in own),
                         ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)))
    found = with_link_counts(stored(align_tokenizers(docs))).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert with_link_counts(stored(align_tokenizers(docs.where("doc_id < 0")))).count() == 0
