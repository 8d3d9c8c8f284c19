import random

import pytest
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash import near_duplicates, near_links, simhash


def components(nodes, links):
    """The smallest node that links lead to, by walking."""
    partners = {n: {n} for n in nodes}
    for a, b in links:
        partners[a].add(b)
        partners[b].add(a)
    found = {}
    for node in sorted(nodes):
        if node not in found:
            reached, new = {node}, [node]
            while new:
                more = partners[new.pop()] - reached
                reached |= more
                new += more
            found |= dict.fromkeys(reached, node)
    return found


def test_a_bit_is_set_by_more_than_half_of_the_shingles():
    words = [b"a", b"b", b"c", b"d", b"e", b"f"]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) >= 2)
    assert simhash(b"A b\tC  d\ne F") % (1 << 64) == expected
    assert simhash(b"A") % (1 << 64) == xxhash.xxh64_intdigest(b"a", 42)
    assert simhash(None) == simhash(b" \n") == 0


@pytest.mark.parametrize("meeting, block_rows", [(256, 4096), (1, 4096), (256, 10)])
def test_all_links_are_found(spark, meeting, block_rows):
    choose = random.Random(5)
    prints = {0, 1, -1}
    for _ in range(8):
        centre = choose.getrandbits(64)
        for _ in range(40):
            near = centre
            for k in choose.sample(range(64), choose.randrange(7)):
                near ^= 1 << k
            prints.add(near - (1 << 64) if near >> 63 else near)
    links = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [tuple(r) for r in near_links(table, 4, meeting, block_rows).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 or components(prints, links)[a] == components(prints, links)[b] for a, b in found)
    assert components(prints, found) == components(prints, links)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    nodes = {n for link in links for n in link}
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    expected = components(nodes, links)
    assert {r.node: r.component for r in found} | {c: c for c in expected.values()} == expected


def test_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 11
    assert found[1] == found[2] == 1
    assert found[3] == found[4] == found[5] == 3
    assert found[7] == 7 and found[None] is None
    assert near_duplicates(no_documents).collect() == []
