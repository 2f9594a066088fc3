import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helpers import SMALL
from lakemill.llm.alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, Aligner, alignment_summary, read_vocabularies
from lakemill.llm.packing import byte_letters
from lakemill.sources.tables import read_table

ODD = [None, "", " ", "a", "  two  blanks ", "tab\t and\n line \n", "日本語 한글 \U0001f600! é", "a ▁ b", "▁", "<|endoftext|> <s> <0x0A> x",
       "\x00 \x85  x 　y", "ﬁ ½ ǅ", "don't (stop), 12ab3...", "x" * 3000, "\U0001f9ff" * 9 + " \U0001f9ff", "\r\n\r\n  code()\n    more()"]


def token_bytes():
    """Both tokenizers run on whole texts, each token as its bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/{BYTE_VOCABULARY}"), SentencePieceProcessor(model_file=f"{folder}/{PIECE_VOCABULARY}")
    a.encode_special_tokens = True
    value = {c: i for i, c in byte_letters().items()}

    def encode(text):
        x = [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            y.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        same = b"".join(t for _, t in x) == b"".join(t for _, t in y) == (" " + text).encode()
        return (x, y) if text and same else ([], [])

    return encode


def owners(tokens):
    """Number of the token that holds each byte."""
    return [k for k, (_, t) in enumerate(tokens) for _ in t]


def plain_summary(texts):
    """Every byte looked at in turn."""
    encode, rows = token_bytes(), []
    for text in texts:
        a, b = encode(text or "")
        links = sorted(set(zip(owners(a), owners(b))))
        groups, last = [], (-1, -1)
        for at, (i, j) in enumerate(links):
            if i != last[0] and j != last[1]:
                groups.append(([], []))
            for side, k, token in ((0, i, a), (1, j, b)):
                if k != last[side]:
                    groups[-1][side].append(str(token[k][0]))
            last = (i, j)
        rows.append((len(a), len(b), groups, [(a[i][0], b[j][0]) for i, j in links]))
    docs = Counter(pair for row in rows for pair in set(row[3]))
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(most.get(a, 0), n)
    for n_a, n_b, groups, links in rows:
        text = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        yield (n_a, n_b, len(groups), len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_summary_equals_a_walk_over_all_bytes(spark):
    texts = [x.text for x in read_table(spark, SMALL, "documents").select("text").collect()] + ODD + ODD[:8]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    expected = dict(enumerate(plain_summary(texts)))
    for common in (1 << 19, 50):  # all pairs broadcast, and nearly none
        found = {x[0]: tuple(x[1:]) for x in alignment_summary(docs, common=common).collect()}
        assert found == expected


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    found = sorted(map(tuple, alignment_summary(docs).collect()), key=str)
    assert [x[:4] for x in found] == [(3, 0, 0, 0), (None, 2, 2, 2), (None, 2, 2, 2)]
    assert alignment_summary(docs.limit(0)).count() == 0


def test_a_word_that_cannot_be_given_back_spoils_only_its_text():
    found = list(Aligner(*read_vocabularies()).align(["good one", "bad ▁ one", "good two"]))
    assert [x[0] > 0 for x in found] == [True, False, True]
