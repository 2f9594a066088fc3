import random

import pytest
import xxhash

from lakemill.llm.components import components
from lakemill.llm.simhash import fingerprint, first_of_groups, near_groups, near_links


def groups(nodes, near):
    """Smallest member of every node's component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("group", [1 << 15, 8])
def test_links_join_all_fingerprints_within_the_radius(spark, group):
    r = random.Random(1)
    prints = {r.getrandbits(64) for _ in range(60)}
    for f in list(prints)[:25]:
        for _ in range(4):
            for bit in r.sample(range(64), r.randint(1, 6)):
                f ^= 1 << bit
            prints.add(f)
    prints |= {r.getrandbits(50) << 14} | {(0xABCDE << 44) + r.getrandbits(14) for _ in range(120)}  # these crowd one prefix
    signed = [f - (1 << 64) if f >> 63 else f for f in prints]
    found = components(near_links(spark.createDataFrame([(f,) for f in signed], "fp long"), 4, group))
    root = {f: f for f in signed} | {x.node: x.root for x in found.collect()}
    expected = groups(signed, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 4)
    assert root == expected and len(set(root.values())) < len(root)


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (None, 3), (101, 100)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {x.node: x.root for x in found} == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_fingerprint_counts_bits_of_all_shingles():
    text = "A b\tc  d e BÉ"
    shingles = [s.encode() for s in ("a b c d", "b c d e", "c d e bÉ")]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint(text, 4) & (2**64 - 1) == bits
    assert fingerprint("One two", 4) & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_groups_and_survivors(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "a"), (3, long + " more", "a"), (9, "other words stand here now", None), (9, "other words stand here now", None),
            (7, None, "b"), (8, "", "b"), (None, "some text without any id", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = near_groups(docs, 4, 4).collect()
    assert sorted((x.id or -1, x.component_id or -1) for x in found) == [(-1, -1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    kept = first_of_groups(docs)
    assert kept.columns == docs.columns and sorted(x.doc_id or -1 for x in kept.collect()) == [-1, 3, 7, 9]
    assert near_groups(docs.limit(0), 4, 4).collect() == []


def test_rows_with_one_id_and_different_texts_all_count(spark):
    p, q = (" ".join(f"{c}{i}" for i in range(90)) for c in "pq")
    docs = spark.createDataFrame([(2, p), (4, p), (4, q), (4, q)], "doc_id long, text string")
    assert sorted(map(tuple, first_of_groups(docs).collect())) == [(2, p), (4, q)]
