import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakemill.llm.packing import WordIds, first_fit, pack, pack_in_order, packed_pieces, read_vocabulary
from lakemill.sources.tables import read_table
from helpers import SMALL

ODD = ["", None, " \t\n", "It's I'LL don't 'sabc", "<|endoftext|> <|ENDOFTEXT|>x", "Ünïcode ǅ ΣΑΣ İstanbul", "é ́a Å",
       "a b c\u0085d \x1c x\x1fy", "12ab3½ ²x ªº µm", "Wait...what?! (no), 'tis", "日本語 한글 \U0001f600!", "Å Å ÿ. Ÿ× ÷a", "x" * 3000]


def test_ids_equal_those_of_the_tokenizer(spark):
    vocabulary = read_vocabulary()
    tokenizer, ids = Tokenizer.from_str(vocabulary), WordIds(vocabulary)
    texts = [x.text for x in read_table(spark, SMALL, "documents").collect()]
    for text in texts + ODD:
        assert ids.of(text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_first_fit_equals_a_plain_search():
    r = random.Random(2)
    for n in (0, 1, 2, 37, 200):
        sizes = sorted((r.randint(1, 50) for _ in range(n)), reverse=True)
        free, expected = [], []
        for size in sizes:
            k = next((i for i, f in enumerate(free) if f >= size), len(free))
            free += [50] * (k == len(free))
            expected.append((k, 50 - free[k]))
            free[k] -= size
        assert first_fit(sizes, 50) == expected


def test_pieces_restore_every_document(spark):
    r = random.Random(3)
    rows = [(i, " ".join(r.choices(["the", "Cat.", "sat!", "été"], k=r.randint(0, 90))), "x") for i in range(150)]
    rows += [(i + 1000, t, "odd") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (7, "again", "x"), (7, "again", "x")]
    vocabulary = read_vocabulary()
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pack(docs, vocabulary, length=64, pieces_per_group=40).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = {}
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 64):
            expected.setdefault((i, at, len(ids)), []).append(ids[at : at + 64])
    got, sequences = {}, {}
    for x in found:
        ids = np.frombuffer(x.ids, "<u4").tolist()
        got.setdefault((x.doc_id, x.start, x.doc_tokens), []).append(ids)
        sequences.setdefault(x.sequence_id, []).append((x.offset, len(ids)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 64
    assert sum(map(len, (x.ids for x in found))) / 4 > 0.93 * 64 * len(sequences)
    one = packed_pieces(docs.where("doc_id = 1001")).first()
    assert (one.length, one.ids_crc32) == (1, zlib.crc32(b"\x01\0\0\0"))
    assert packed_pieces(docs.limit(0)).count() == 0


def test_other_tokenizers_see_whole_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    found = pack(spark.createDataFrame([(1, "a b  c"), (2, None)], "doc_id long, text string"), vocabulary).collect()
    ids = {x.doc_id: np.frombuffer(x.ids, "<u4").tolist() for x in found}
    assert ids == {1: Tokenizer.from_str(vocabulary).encode("a b  c").ids + [1], 2: [1]}


def test_stored_order_is_kept(spark, tmp_path):
    r = random.Random(6)
    texts = ["word " * r.choice([1, 20, 90, 400]) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(str(tmp_path / "docs"))
    for frame in (spark.read.parquet(str(tmp_path / "docs")), docs):
        found = pack_in_order(frame, read_vocabulary(), length=128, pieces_per_group=100).collect()
        assert sum(len(x.ids) for x in found) == 4 * sum(len(t.split()) + 1 for t in texts)
        sequences = sorted({x.sequence_id for x in found})
        rank = {s: i / len(sequences) for i, s in enumerate(sequences)}
        assert max(abs(rank[x.sequence_id] - x.doc_id / 2000) for x in found) < 0.1
        assert len({(x.sequence_id, x.offset) for x in found}) == len(found)


def test_stored_rows_are_numbered_without_a_second_python_process(spark, tmp_path):
    spark.range(20).selectExpr("id doc_id", "'some words' text").write.parquet(str(tmp_path / "docs"))
    packed = pack_in_order(spark.read.parquet(str(tmp_path / "docs")), read_vocabulary())
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "ArrowEvalPython" not in plan
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan  # a list of Python rows would be an RDD of Python's own


def test_a_worker_keeps_a_bounded_number_of_words():
    ids = WordIds(read_vocabulary(), 1 << 18)
    first = ids.of("w0 w1").tolist()
    ids.of(" ".join(f"w{i}" for i in range(300_000)))
    assert len(ids) <= 1 << 18
    assert ids.of("w0 w1").tolist() == first
