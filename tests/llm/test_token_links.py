"""Token links against tokenising whole texts and comparing all byte ranges."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chanscope.llm import token_links
from chanscope.llm.bpe import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """Per text: its measures, groups, and the id pairs of its overlaps."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    to_byte = byte_characters()
    found = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts = ([bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                  else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or {b"".join(p) for p in parts} != {(" " + text).encode()}:
            found.append(((0,) * 5, "", []))
            continue
        spans = []
        for side in parts:
            at, out = 0, []
            for token in side:
                out.append((at, at + len(token)))
                at += len(token)
            spans.append(out)
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, shared = [], 0
        for low, high in zip([0, *cuts], cuts):
            sides = [[i for i, (s, _) in zip(ids[k], spans[k]) if low <= s < high] for k in (0, 1)]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            shared += len(sides[0]) * len(sides[1])
        pairs, first = [], 0
        for i, (s, e) in zip(ids[0], spans[0]):
            while spans[1][first][1] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][0] < e:
                pairs.append((i, ids[1][k]))
                k += 1
        found.append(((len(ids[0]), len(ids[1]), len(groups), len(pairs), shared),
                      ";".join(groups), pairs))
    return found


def expected(texts):
    found = plain(texts)
    docs = Counter(p for _, _, pairs in found for p in set(pairs))
    highest = Counter()
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    return [(*measures, groups, sum(docs[p] == highest[p[0]] for p in pairs),
             sum(docs[p] for p in pairs)) for measures, groups, pairs in found]


ODD = ["", None, " ", "  ", "a", " a  b\n\n c ", "}\r\n x();\r", "tab\t \tend \n", "▁ x", "x　y \xa0z",
       "<|endoftext|> and <s> </s> <0x41>", "🙂🙂 é é 日本語の文章", "\x1c \x1d a\x1f b", "x" * 3000,
       "don't  we'll 's 12345 1,000.50", "\0 nul ​ zero", "ab " * 2000, "a b", "a b"]


@pytest.mark.parametrize("frequent", [1_000_000, 40, 0])
def test_odd_texts(spark, frequent):
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(ODD)],
                                 "doc_id int, text string, groups string, n_a int")
    rows = token_links.align(docs, *FILES, frequent=frequent).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == expected(ODD)


def test_corpus(spark, data_root):
    rows = token_links.document_token_links(spark, f"{data_root}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(
        f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()}
    wanted = dict(zip(texts, expected(list(texts.values()))))
    assert len(rows) == len(wanted)
    for r in rows:
        n_a, n_b, n_groups, n_links, shared, _, best, total = wanted[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_shared, r.n_best, r.count_sum) == (
            n_a, n_b, n_groups, n_links, shared, best, total)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_links.align(docs, *FILES).collect() == []
